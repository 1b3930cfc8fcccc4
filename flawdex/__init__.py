"""Ingest, catalog, search and analyse software vulnerability (CVE) records on Spark."""

__version__ = "0.1.0"
