"""Batch jobs that compose operators and publish their results under a destination folder."""
