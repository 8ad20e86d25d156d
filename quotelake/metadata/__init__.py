"""Reports and search over the metadata documents of every table in a lake."""
