"""Column expressions for business keys, money, timestamps and validation. All run in the JVM."""
