"""Stored-line and change-feed jobs against their reference SQL over the sf0.01 tables."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from termweights.plans import change_jobs, stored_jobs, stored_jobs_sql, table_jobs
from tests.compare import assert_same_rows

STORED = [
    "validate_term_count_lines", "read_term_counts", "validate_doc_size_lines", "read_doc_sizes",
]


@pytest.mark.parametrize("name", STORED)
def test_stored_matches_reference_sql(spark, sf001, name):
    df = getattr(stored_jobs, name)(spark, sf001)
    assert_same_rows(df, sf001, getattr(stored_jobs_sql, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ["resume_from_term_counts", "resume_from_doc_sizes"])
def test_resume_matches_reference_sql(spark, sf001, tmp_out, name):
    df = getattr(stored_jobs, name)(spark, sf001, output_root=tmp_out)
    assert_same_rows(df, sf001, getattr(stored_jobs_sql, name.upper() + "_SQL"))
    scores = [r.value for r in spark.read.text(tmp_out + "/TFIDF").collect()]
    assert len(scores) == df.count()


@pytest.mark.parametrize("name", ["current_documents", "incremental_rescore", "chunk_quarantine"])
def test_changes_match_reference_sql(spark, sf001, tmp_out, name):
    df = getattr(change_jobs, name)(spark, sf001, output_root=tmp_out)
    assert_same_rows(df, sf001, getattr(stored_jobs_sql, name.upper() + "_SQL"))


def test_documents_as_of_end_equals_current(spark, sf001, tmp_out):
    late = dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)
    as_of = change_jobs.documents_as_of(spark, sf001, late).select("doc_id", "last_change_id", "n_tokens")
    current = change_jobs.current_documents(spark, sf001, output_root=tmp_out)
    assert sorted(as_of.collect()) == sorted(current.collect())


def test_merge_twice_is_stable(spark, sf001, tmp_out):
    first = stored_jobs.merge_term_count_tables(spark, sf001, output_root=tmp_out + "/a")
    again = stored_jobs.merge_term_count_tables(spark, sf001, output_root=tmp_out + "/b")
    assert sorted(first.collect()) == sorted(again.collect())
    fresh = first.where("origin = 'fresh'").select("doc_id").distinct()
    stored = first.where("origin = 'stored'").select("doc_id").distinct()
    assert fresh.intersect(stored).count() == 0


@pytest.fixture()
def small_tables(spark, tmp_out) -> str:
    """Three documents and changes to two of them, made up."""
    chunks = [(1, 1, 0, "a b"), (2, 1, 1, "a"), (3, 2, 0, "b"), (4, 3, 0, None)]
    spark.createDataFrame(chunks, "chunk_id long, doc_id long, seq int, text string").write.parquet(tmp_out + "/doc_chunks.parquet")
    changes = [(1, 2, "upsert", "c a", 2), (2, 2, "Delete ", None, 5), (3, 4, "upsert", "b", 3), (3, 4, "upsert", "b", 3)]
    changes = spark.createDataFrame(changes, "change_id long, doc_id long, op string, text string, day int")
    at = F.make_timestamp(F.lit(2026), F.lit(1), "day", F.lit(0), F.lit(0), F.lit(0))
    changes.select("change_id", "doc_id", "op", "text", at.alias("changed_at"), at.alias("received_at")).write.parquet(tmp_out + "/doc_changes.parquet")
    return tmp_out


@pytest.mark.parametrize("day, expected", [
    (1, [(1, None, 3), (2, None, 1), (3, None, 0)]),
    (2, [(1, None, 3), (2, 1, 2), (3, None, 0)]),
    (4, [(1, None, 3), (2, 1, 2), (3, None, 0), (4, 3, 1)]),
    (5, [(1, None, 3), (3, None, 0), (4, 3, 1)]),
])
def test_documents_as_of_a_day(spark, small_tables, day, expected):
    found = change_jobs.documents_as_of(spark, small_tables, dt.datetime(2026, 1, day, tzinfo=dt.timezone.utc))
    assert sorted((r.doc_id, r.last_change_id, r.n_tokens) for r in found.collect()) == expected


def test_score_deltas_cover_the_touched_documents(spark, small_tables):
    found = {(r.doc_id, r.word): (r.old_tfidf, r.new_tfidf) for r in change_jobs.score_deltas_after_changes(spark, small_tables).collect()}
    half = pytest.approx(math.log(1.5), abs=1e-6)
    assert found == {(2, "b"): (half, None), (4, "b"): (None, half)}


def test_sparse_vectors_hold_every_score(spark, small_tables):
    words = {r.term_id: r.word for r in table_jobs.vocabulary_index(spark, small_tables).collect()}
    scores = {(r.doc_id, r.word): r.tfidf for r in table_jobs.score_document_table(spark, small_tables).collect()}
    vectors = table_jobs.sparse_document_vectors(spark, small_tables).collect()
    assert all(list(r.term_ids) == sorted(r.term_ids) for r in vectors)
    assert {(r.doc_id, words[i]): w for r in vectors for i, w in zip(r.term_ids, r.weights)} == scores


def test_resumed_scores_are_not_parsed_again_when_read(spark, tmp_out):
    lines = spark.createDataFrame([(1, "x@a\t1/2"), (2, "y@a\t1/2"), (3, "x@b\t1/1"), (4, "no line")], "row_id long, line string")
    lines.write.parquet(tmp_out + "/doc_size_lines.parquet")
    scores = stored_jobs.resume_from_doc_sizes(spark, tmp_out, output_root=tmp_out + "/out")
    assert not [file for file in scores.inputFiles() if "doc_size_lines" in file]
    assert sorted((r.doc_id, r.word, r.doc_freq) for r in scores.collect()) == [("a", "x", 2), ("a", "y", 1), ("b", "x", 2)]
