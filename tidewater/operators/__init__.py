"""Relational building blocks: newest row per key, top-k, upserts, checks."""
from tidewater.operators.latest import latest_per_key
from tidewater.operators.merged import NewestRows
from tidewater.operators.quality import TableChecks, quality_report
from tidewater.operators.upsert import HashedTable, after_high_water_mark, upsert_by_key

__all__ = [
    "HashedTable",
    "NewestRows",
    "TableChecks",
    "after_high_water_mark",
    "latest_per_key",
    "quality_report",
    "upsert_by_key",
]
