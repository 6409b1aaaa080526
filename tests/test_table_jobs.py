"""Table jobs against their reference SQL over the sf0.01 tables."""

from __future__ import annotations

import pytest

from termweights.plans import table_jobs, table_jobs_sql
from tests.compare import assert_same_rows

CHECKED = [
    "tokenize_documents", "corpus_size_table", "term_counts", "doc_sizes", "doc_frequencies",
    "with_doc_size", "with_doc_freq", "with_num_docs", "score_document_table", "term_frequency",
    "inverse_doc_frequency", "idf_documented_formula", "order_scores", "l2_normalized_scores",
    "pruned_scores", "vocabulary_index", "stop_word_list", "top_documents_per_term",
    "topic_keywords", "unanswerable_searches", "score_shared_documents",
    "search_ranking", "bm25_search_ranking", "sublinear_tf_scores", "per_source_doc_frequencies",
]


@pytest.mark.parametrize("name", CHECKED)
def test_matches_reference_sql(spark, sf001, name):
    df = getattr(table_jobs, name)(spark, sf001)
    sql = getattr(table_jobs_sql, name.upper() + "_SQL")
    assert_same_rows(df, sf001, sql)
