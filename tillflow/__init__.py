"""Ingest, validate and analyse e-commerce events with Spark."""

__version__ = "0.2.0"
