"""ioclake: threat-indicator feed processing on Apache Spark.

Feeds arrive as fetched HTTP payloads; the library decodes and parses them,
turns records into canonical, deterministically identified indicators,
filters and tags them, merges them into an indicator store with a full
sighting history, and answers lookup, corroboration and feed-health
questions.  Every operator is a DataFrame -> DataFrame transformation or a
Column function, so it runs the same way in batch and in Structured
Streaming.
"""

__all__ = ["tables", "functions", "sources", "operators", "plans", "streaming"]
