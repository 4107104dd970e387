"""Ingestion pipelines that build typed film records from id lists and landed JSON."""
