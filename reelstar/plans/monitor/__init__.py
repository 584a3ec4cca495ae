"""Data quality checks for API responses and warehouse tables."""
