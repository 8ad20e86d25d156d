"""Commits, branches and tags over an append-only quote table."""
