"""Models trained on the warehouse tables. Each job publishes its result with a quality report."""
