"""Data sources and sinks: input tables, landing folders, CSV datasets and stored tables."""
