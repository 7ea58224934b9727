"""Loads from the back-office feed. Each inserts only missing rows, so it is safe to rerun."""
