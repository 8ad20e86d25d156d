"""Sketches and sampling for low-cost profiling of large tables."""
