"""Row-level expressions for name lists, data cleaning, film metrics and JSON validation."""
