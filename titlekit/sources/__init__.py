"""Data sources and sinks: Parquet tables, shared scratch storage and the film API."""
