"""Data quality checks that detect constraint violations, and jobs that repair them."""
