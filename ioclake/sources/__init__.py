"""Payload sources: fetching, classifying, decoding, archiving and parsing feed bodies."""
