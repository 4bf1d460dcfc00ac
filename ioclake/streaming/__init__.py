"""Structured Streaming forms of the ingest, corroboration, alerting and run-log jobs."""
