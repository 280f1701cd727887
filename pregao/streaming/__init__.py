"""Structured Streaming forms of the jobs: incremental refinement, on-arrival
refinement, streaming payload ingest and notification filters."""
