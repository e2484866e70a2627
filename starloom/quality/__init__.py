"""Data quality checks, profiles and reports for the sales warehouse tables."""
