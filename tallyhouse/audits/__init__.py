"""Read-only data quality checks for the sources, the warehouse tables and the run log."""
