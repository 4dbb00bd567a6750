"""Ingest, store and analyse the listening histories of many listeners on Apache Spark."""

__version__ = "0.1.0"
