"""Readers: the feed frames, the raw and lookup tables, landed JSON, CSV, JDBC."""
