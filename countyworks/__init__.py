"""Ingest, store and analyse county-level health and census data with Spark."""

__version__ = "0.1.0"
