"""Fetch, validate, curate and analyse a film catalogue with PySpark."""

__version__ = "0.1.0"
