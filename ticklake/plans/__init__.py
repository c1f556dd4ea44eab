"""End-to-end jobs: ingest, suffix, check and load, each a function over paths."""
