"""Whole jobs composed from the operators: ingest, replay, backfill and maintenance."""
