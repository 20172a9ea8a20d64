"""Jobs over the stored text tables."""

import os
import zlib

from tidewater.llm import jobs


def test_toxic_documents_that_were_held_out_are_found(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(os.path.join(tables, "labels.parquet")).collect()}
    rows = jobs.document_toxicity(spark, tables).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5) for r in rows)
    found = {c: [r.predicted for r in rows if r.held_out and labels.get(r.doc_id) == c] for c in (0, 1)}
    assert sum(found[1]) >= 0.9 * len(found[1]) and sum(found[0]) < 0.05 * len(found[0])
