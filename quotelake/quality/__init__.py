"""Data quality checks for the stored quotes and their upstream feed."""
