"""Streaming jobs over rows that arrive in several files, some late and some twice; all rows are made up."""

from __future__ import annotations

import pytest

from termweights.plans import  stored_jobs_sql
from termweights.streaming import change_stream, frequency_stream
from tests.compare import assert_same_rows

LINE = "line_id long, file_name string, byte_offset long, line string, read_at string"
FIRST_LINES = [
    (1, "a.txt", 0, "x y x", "2026-01-05 10:00:00"),
    (2, "_tmp-1", 0, "hidden", "2026-01-05 10:00:00"),
]
LATER_LINES = [
    (1, "a.txt", 0, "x y x", "2026-01-05 10:00:00"),
    (3, "b.txt", 0, "y z", "2026-01-12 00:00:00"),
    (4, "a.txt", 6, "x", "2026-01-04 23:00:00"),
]


def add_rows(spark, tables: str, name: str, rows, schema: str) -> None:
    df = spark.createDataFrame(rows, schema)
    times = {c: df[c].cast("timestamp") for c in df.columns if c.endswith("_at")}
    df.withColumns(times).coalesce(1).write.mode("append").parquet(f"{tables}/{name}.parquet")


def test_change_stream_keeps_the_newest_change_of_each_document(spark, tmp_out):
    add_rows(spark, tmp_out, "doc_chunks", [(1, 1, "a b"), (2, 2, "a"), (3, 4, "d")], "chunk_id long, doc_id long, text string")
    schema = "change_id long, doc_id long, op string, text string, changed_at string, received_at string"
    add_rows(spark, tmp_out, "doc_changes", [(1, 2, "UPSERT", "c c", "2026-01-03 00:00:00", "2026-01-03 00:00:00")], schema)
    change_stream.streaming_incremental_scores(spark, tmp_out, tmp_out + "/out").count()
    later = [
        (1, 2, "UPSERT", "c c", "2026-01-03 00:00:00", "2026-01-03 00:00:00"),
        (2, 2, "upsert", "late", "2026-01-02 00:00:00", "2026-01-09 00:00:00"),
        (3, 1, " delete", None, "2026-01-04 00:00:00", "2026-01-09 00:00:00"),
        (4, 3, "upsert", "a", "2026-01-04 00:00:00", "2026-01-09 00:00:00"),
    ]
    add_rows(spark, tmp_out, "doc_changes", later, schema)
    scores = change_stream.streaming_incremental_scores(spark, tmp_out, tmp_out + "/out")
    assert sorted((r.doc_id, r.word, r.word_count) for r in scores.collect()) == [(2, "c", 2), (3, "a", 1), (4, "d", 1)]


def test_signed_changes_equal_a_recount_after_every_batch(spark, tmp_out, monkeypatch):
    add_rows(spark, tmp_out, "doc_chunks", [(1, 1, "a b a"), (2, 2, "a"), (3, 2, "c"), (4, 4, None), (5, None, "z")], "chunk_id long, doc_id long, text string")
    monkeypatch.setattr(frequency_stream.apply_changes, "__defaults__", (2,))
    batches = [
        [(1, 2, "UPSERT", "c d", "2026-01-03"), (2, 1, "delete", None, "2026-01-03")],
        [(1, 2, "UPSERT", "c d", "2026-01-03"), (3, 2, "upsert", "late", "2026-01-02"), (4, 9, "upsert", "", "2026-01-03")],
        [(5, 1, "upsert", "b b", "2026-01-04"), (6, 1, "upsert", "e", "2026-01-04"), (7, 9, " Delete ", None, "2026-01-05")],
        [(8, 9, "upsert", "before its deletion", "2026-01-04"), (9, 4, "upsert", "a c", "2026-01-09")],
    ]
    for events in batches:
        add_rows(spark, tmp_out, "doc_changes", [(*event, event[-1]) for event in events], "change_id long, doc_id long, op string, text string, changed_at string, received_at string")
        for _ in range(2):
            found = frequency_stream.maintained_doc_frequencies(spark, tmp_out, tmp_out + "/out")
            assert_same_rows(found, tmp_out, stored_jobs_sql.MAINTAINED_DOC_FREQUENCIES_SQL.replace("doc_changes", f"read_parquet('{tmp_out}/doc_changes.parquet/*.parquet')").replace("doc_chunks", f"read_parquet('{tmp_out}/doc_chunks.parquet/*.parquet')"))
    # A batch that is replayed leaves everything as it was.
    before = sorted(found.collect())
    last = spark.createDataFrame([(8, 9, "upsert", "before its deletion", "2026-01-04"), (9, 4, "upsert", "a c", "2026-01-09")], "change_id long, doc_id long, op string, text string, changed_at string")
    frequency_stream.apply_changes(last.withColumn("changed_at", last.changed_at.cast("timestamp")), tmp_out + "/out/store", len(batches))
    assert sorted(frequency_stream.current_frequencies(spark, tmp_out + "/out/store").collect()) == before


def test_maintained_frequencies_match_reference_sql(spark, sf001, tmp_out):
    assert_same_rows(frequency_stream.maintained_doc_frequencies(spark, sf001, tmp_out), sf001, stored_jobs_sql.MAINTAINED_DOC_FREQUENCIES_SQL)
