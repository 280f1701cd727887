"""Spark jobs for daily index-portfolio snapshots.

Stored API responses become date-partitioned raw Parquet; a refinement job
detects which columns hold weights, quantities and keys, parses
Brazilian-formatted numbers, summarises each holding and publishes the
result as a partitioned table for Spark SQL, in batch or as files arrive.
Everything is expressed with the DataFrame, SQL and Structured Streaming
APIs so Catalyst plans the scans, shuffles and aggregations.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
