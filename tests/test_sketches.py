"""Approximate jobs stay within their error bounds of exact counts."""

from __future__ import annotations

from termweights.plans import directory_jobs, directory_jobs_sql, sketch_jobs, table_jobs_sql
from tests.compare import duckdb_rows


def test_frequent_terms(spark, sf001):
    exact = dict(duckdb_rows(sf001, directory_jobs_sql.WORD_OCCURRENCES_SQL))
    total = sum(exact.values())
    found = {r.word: r.occurrences_estimate for r in directory_jobs.approx_frequent_terms(spark, sf001, tracked=8000).collect()}
    assert {word for word, n in exact.items() if n >= 0.001 * total} <= set(found)
    assert all(0 <= n - exact[word] <= 0.0005 * total for word, n in found.items())


def test_doc_frequencies(spark, sf001):
    exact = dict(duckdb_rows(sf001, table_jobs_sql.DOC_FREQUENCIES_SQL))
    [(num_docs,)] = duckdb_rows(sf001, table_jobs_sql.CORPUS_SIZE_TABLE_SQL)
    found = {r.word: r.doc_freq_estimate for r in sketch_jobs.approx_doc_frequencies(spark, sf001).collect()}
    assert set(found) == set(exact)
    assert all(abs(n - exact[word]) <= 0.01 * num_docs for word, n in found.items())
    assert sum(abs(n - exact[word]) > max(1, 0.02 * exact[word]) for word, n in found.items()) <= 0.01 * len(exact)


def test_doc_size_quantiles(spark, sf001):
    sizes = sorted(size for _, size in duckdb_rows(sf001, table_jobs_sql.DOC_SIZES_SQL))
    for p, size in sketch_jobs.approx_doc_size_quantiles(spark, sf001).collect():
        below, up_to = sum(s < size for s in sizes), sum(s <= size for s in sizes)
        assert size in sizes and below <= (p + 0.01) * len(sizes) and up_to >= (p - 0.01) * len(sizes)
