"""Create, load, query, inspect and maintain catalog tables."""
