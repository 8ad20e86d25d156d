"""Idempotent batch ingestion of quotes from a provider into a table."""
