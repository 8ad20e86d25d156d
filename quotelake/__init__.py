"""Load, version, validate and analyse daily stock quotes in a data lake, using only PySpark."""

__version__ = "0.1.0"
