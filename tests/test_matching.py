"""Queries matched with documents block by block, against plain sums; the collections are made up."""

from __future__ import annotations

import random

import pytest
from termweights.corpus import corpus_from_rows
from termweights.operators import posting_blocks
from termweights.plans import table_jobs


@pytest.fixture(scope="module")
def collection():
    """Weights by document and word: one word in all documents, one that weighs nothing, copies, and rare words."""
    rng, docs = random.Random(4), {}
    for doc in range(400):
        docs[doc] = dict(docs[doc - 1]) if doc % 7 == 1 else {"all": rng.random() / 10, "nothing": 0.0} | {f"w{rng.randint(0, 90)}": rng.random() for _ in range(4)}
    return docs


def _frames(spark, docs, searches):
    scores = [(word, doc, weight) for doc, words in docs.items() for word, weight in words.items()]
    searched = [(query, word) for query, words in searches.items() for word in words]
    return spark.createDataFrame(searched, "query_id long, word string"), spark.createDataFrame(scores, "word string, doc_id long, weight double")


def _ranked(docs, words):
    found = [(round(sum(held.get(word, 0) for word in words), 12), doc) for doc, held in docs.items() if set(words) & set(held)]
    return [doc for _, doc in sorted(found, key=lambda hit: (-hit[0], hit[1]))]


SEARCHES = {i: ["all", f"w{i}", f"w{i + 30}"] for i in range(60)} | {100: ["nothing"], 101: ["nothing", "w3"], 102: ["nowhere"], 103: ["all"]}


def test_searched_documents_keep_only_searched_words(spark):
    rows = spark.createDataFrame([(1, "a b b"), (1, "c b"), (2, "c c"), (3, None), (4, "a")], "doc_id long, text string")
    words = spark.createDataFrame([("a", 0), ("b", 1)], "word string, term long")
    found = {row.id: (row.doc_size, dict(zip(row.terms, row.counts))) for row in table_jobs.searched_documents(corpus_from_rows(rows), words).collect()}
    assert found == {1: (5, {0: 1, 1: 3}), 4: (1, {0: 1})}


def test_blocks_are_opened_once_for_all_searches(spark, collection):
    searched, scores = _frames(spark, collection, {1: ["all"], 2: ["all", "w1"], 3: ["all", "w2"]})
    scores = scores.selectExpr("word", "doc_id", "1L as word_count", "2L as doc_size", "4L as doc_freq", "0.5 * ln(2D) as tfidf")
    blocks = posting_blocks.build_blocks(scores, 8, size=16).cache()
    found = posting_blocks.search_blocks(blocks, searched, 2).orderBy("query_id", "rank").collect()
    same = {doc: dict.fromkeys(words, 1.0) for doc, words in collection.items()}
    assert [(r.query_id, r.doc_id) for r in found] == [(q, doc) for q, words in ((1, ["all"]), (2, ["all", "w1"]), (3, ["all", "w2"])) for doc in _ranked(same, words)[:2]]
