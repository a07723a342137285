"""Structured Streaming versions of the ingestion, cleaning, scoring and monitoring jobs."""
