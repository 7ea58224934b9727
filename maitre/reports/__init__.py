"""Read-only reports on sales, dishes, clients, reservations and the call log."""
