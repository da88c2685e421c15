"""Schemas of the raw feeds, and parsers that turn lines and messages into typed rows.

Every parser works on batch and streaming DataFrames and passes unrelated columns through. The
typed tables from ``plans.ingest.typed_tables`` skip parsing, so a batch job can read one instead
of the raw feed and benefit from column pruning.
"""
