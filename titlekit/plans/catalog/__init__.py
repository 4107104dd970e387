"""Build and maintain the stored catalog from typed film records."""
