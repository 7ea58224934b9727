"""Multi-table workflows that change the database state: migration, seeding and deployment."""
