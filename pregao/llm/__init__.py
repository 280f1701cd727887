"""Operators for preparing text corpora: filtering, deduplication, decontamination, encoding, scoring."""
