"""Ingest, store and analyse the execution events of software agents with PySpark."""

__version__ = "0.1.0"
