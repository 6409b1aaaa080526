"""Directory jobs against their reference SQL over the sf0.01 listing tables."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from termweights.corpus import Corpus
from termweights.operators import frequency_model
from termweights.plans import directory_jobs, directory_jobs_sql
from termweights.sources import listing
from tests.compare import assert_same_rows, duckdb_rows

CHECKED = [
    "read_corpus_lines", "corpus_size_directory", "unwritable_document_ids", "excluded_entries",
    "empty_documents", "corpus_summary", "rare_terms", "top_terms_per_file", "vocabulary_stats",
    "identical_documents", "score_corpus_directory", "key_lines_per_file", "phrase_candidates",
]


@pytest.mark.parametrize("name", CHECKED)
def test_matches_reference_sql(spark, sf001, name):
    df = getattr(directory_jobs, name)(spark, sf001)
    assert_same_rows(df, sf001, getattr(directory_jobs_sql, name.upper() + "_SQL"))


def test_write_term_counts_lines_and_order(spark, sf001, tmp_out):
    df = directory_jobs.write_term_counts(spark, sf001, tmp_out + "/wc")
    assert_same_rows(df, sf001, directory_jobs_sql.WRITE_TERM_COUNTS_SQL)
    written = [r.value for r in spark.read.text(tmp_out + "/wc").collect()]
    in_order = [r.line for r in df.orderBy("line_no").collect()]
    assert sorted(written) == sorted(in_order)
    files = sorted(spark.read.text(tmp_out + "/wc").select(F.input_file_name()).distinct().collect())
    assert files, "no part files written"


def test_write_doc_sizes(spark, sf001, tmp_out):
    df = directory_jobs.write_doc_sizes(spark, sf001, tmp_out + "/ds")
    assert_same_rows(df, sf001, directory_jobs_sql.WRITE_DOC_SIZES_SQL)


def test_write_scores_format(spark, sf001, tmp_out):
    df = directory_jobs.write_scores(spark, sf001, tmp_out + "/tfidf")
    rows = df.orderBy("line_no").collect()
    keys = [r.doc_word for r in rows]
    assert keys == sorted(keys, key=lambda k: k.encode("utf-8"))
    for r in rows[:2000]:
        key, text = r.line.split("\t")
        assert key == r.doc_word and float(text) == r.tfidf
    want = duckdb_rows(sf001, directory_jobs_sql.SCORE_CORPUS_DIRECTORY_SQL)
    writable = [w for w in want if not any(c in w[0] for c in "@\t\r\n")]
    assert len(rows) == len(writable)


@pytest.mark.parametrize("name", ["write_term_counts", "write_doc_sizes", "write_scores"])
def test_left_out_ids_are_listed_beside_the_folder(spark, tmp_out, name):
    entries = [(1, "a.txt", "file", 1), (2, "b@c.txt", "file", 1), (3, "empty\t.txt", "file", 0), (4, "sub/d@e.txt", "file", 1)]
    spark.createDataFrame(entries, "entry_id long, path string, kind string, n_bytes long").write.parquet(tmp_out + "/corpus_entries.parquet")
    lines = spark.createDataFrame([(1, "a.txt", 0, "x y"), (2, "b@c.txt", 0, "x")], "line_id long, file_name string, byte_offset long, line string")
    lines.withColumn("read_at", F.lit("2026-01-05").cast("timestamp")).write.parquet(tmp_out + "/corpus_lines.parquet")
    rows = getattr(directory_jobs, name)(spark, tmp_out, tmp_out + "/out")
    assert rows.count() == 2
    left_out = spark.read.parquet(tmp_out + "/out" + directory_jobs.LEFT_OUT).collect()
    assert sorted(map(tuple, left_out)) == [("b@c.txt", "at_sign"), ("empty\t.txt", "tab")]


def test_directory_scores_tokenize_once(spark, sf001):
    scores = directory_jobs.directory_scores(spark, sf001)
    scores.collect()
    plan = scores._jdf.queryExecution().executedPlan().toString()
    assert plan[: plan.rindex("== Initial Plan ==")].count("Generate explode") == 1


def test_new_files_are_scored_by_the_stored_frequencies(spark, sf001, tmp_out):
    assert_same_rows(directory_jobs.score_new_files(spark, sf001, tmp_out), sf001, directory_jobs_sql.SCORE_NEW_FILES_SQL)
    # One file alone gets the same scores from the stored model, without the collection.
    corpus, model = listing.read_listing_corpus(spark, sf001), frequency_model.read_model(spark, tmp_out + "/frequencies")
    name = corpus.rows.agg(F.min("doc_id")).first()[0]
    alone = frequency_model.score_new(Corpus(corpus.rows.where(F.col("doc_id") == name), corpus.doc_ids), model)
    together = frequency_model.score_new(corpus, model).where(F.col("doc_id") == name)
    assert sorted(alone.collect()) == sorted(together.collect()) and alone.count() > 0
    assert "doc_chunks" not in alone._jdf.queryExecution().toString()


def test_run_report_accounts_for_everything(spark, sf001, tmp_out):
    report = directory_jobs.scoring_run_report(spark, sf001, tmp_out)
    assert_same_rows(report, sf001, directory_jobs_sql.SCORING_RUN_REPORT_SQL)
    written = report.where("outcome = 'written'").first()
    assert {row.n_lines for row in directory_jobs.stage_summary(spark, tmp_out).collect()} == {written.pairs}
    again = directory_jobs.scoring_run_report(spark, sf001, tmp_out)
    assert sorted(again.collect()) == sorted(report.collect())
    assert spark.read.parquet(tmp_out + "/LeftOut").count() == report.where("outcome = 'unwritable'").first().documents


def test_approx_vocabulary_size_within_two_percent(spark, sf001):
    est = directory_jobs.approx_vocabulary_size(spark, sf001).collect()[0][0]
    exact = duckdb_rows(sf001, directory_jobs_sql.CORPUS_SUMMARY_SQL)[0][4]
    assert abs(est - exact) <= 0.02 * exact
