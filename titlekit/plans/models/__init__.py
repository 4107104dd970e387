"""Models trained on the catalogue with Spark ML."""
