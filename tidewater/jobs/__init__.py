"""Runnable jobs: each takes a session and a warehouse folder and returns a DataFrame.

A warehouse folder holds the stored tables (``ais_frames``,
``raw_vessel_records`` and the lookups) as Parquet datasets.
"""
