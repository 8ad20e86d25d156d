"""Returns, indicators and dashboard metrics computed from stored quotes."""
