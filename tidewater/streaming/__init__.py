"""Structured Streaming jobs: running fusion with keyed state, ingest, snapshot loads."""
