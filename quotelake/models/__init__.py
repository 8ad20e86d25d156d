"""Feature engineering and models trained on quote data."""
