"""Small hand-made corpora with known scores, and the edge cases around them."""

from __future__ import annotations

import os

import pytest

from termweights.corpus import corpus_from_rows
from termweights.functions.tokens import token_array
from termweights.operators import counts as C
from termweights.operators import scoring as S


def text_lines(path: str) -> list[str]:
    """The lines of a text folder, part files in name order."""
    out = []
    for name in sorted(os.listdir(path)):
        if name.startswith("part-"):
            with open(os.path.join(path, name), encoding="utf-8", newline="") as fh:
                out.extend(fh.read().split("\n")[:-1])
    return out


def corpus_of(spark, docs: dict[str, str]):
    rows = spark.createDataFrame(list(docs.items()), "doc_id string, text string")
    return corpus_from_rows(rows)


def scored_rows(spark, docs):
    scores = S.tfidf(corpus_of(spark, docs))
    return [
        (r.doc_id, r.word, r.word_count, r.doc_size, r.doc_freq, round(r.tfidf, 9))
        for r in S.order_scores(scores).join(scores.drop("tfidf"), ["doc_id", "word"]).orderBy("rank").collect()
    ]


def test_basic_scores_and_stored_order(spark):
    docs = {"doc1": "a b a\nc", "doc2": "a c", "doc10": "a d d"}
    assert scored_rows(spark, docs) == [
        ("doc10", "a", 1, 3, 3, 0.0),
        ("doc10", "d", 2, 3, 1, 0.732408192),
        ("doc1", "a", 2, 4, 3, 0.0),
        ("doc1", "b", 1, 4, 1, 0.274653072),
        ("doc1", "c", 1, 4, 2, 0.101366277),
        ("doc2", "a", 1, 2, 3, 0.0),
        ("doc2", "c", 1, 2, 2, 0.202732554),
    ]


def test_empty_document_counts_and_float_ratio(spark):
    docs = {"d1": "x", "d2": "x", "d3": "x y", "d4": ""}
    assert C.corpus_size(corpus_of(spark, docs)).collect()[0].num_docs == 4
    assert scored_rows(spark, docs) == [
        ("d1", "x", 1, 1, 3, 0.287682102),
        ("d2", "x", 1, 1, 3, 0.287682102),
        ("d3", "x", 1, 2, 3, 0.143841051),
        ("d3", "y", 1, 2, 1, 0.693147181),
    ]


def test_documented_formula_divides_in_double(spark):
    df = spark.createDataFrame([(4, 3)], "num_docs long, doc_freq long")
    from termweights.functions.weights import inverse_doc_frequency

    row = df.select(
        inverse_doc_frequency(ratio="float").alias("f"), inverse_doc_frequency(ratio="double").alias("d")
    ).collect()[0]
    assert round(row.f, 9) == 0.287682102 and round(row.d, 9) == 0.287682072


@pytest.mark.parametrize(
    "text, tokens",
    [
        ("The the the, THE", ["The", "the", "the,", "THE"]),
        ("  a\tb\r\nc\fd ", ["a", "b", "c", "d"]),
        ("a\u000bb c d", ["a\u000bb", "c d"]),
        ("größe año", ["größe", "año"]),
        (" \n\t", []),
        (None, []),
    ],
)
def test_tokenization(spark, text, tokens):
    df = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert df.select(token_array("text")).collect()[0][0] == tokens
    assert [r.word for r in C.tokenize(df).collect()] == tokens


def test_delimiters_inside_tokens(spark):
    docs = {"m1": "bob@x.org k=v x=5 foo@", "m2": "a/b k=v"}
    assert scored_rows(spark, docs) == [
        ("m1", "bob@x.org", 1, 4, 1, 0.173286795),
        ("m1", "foo@", 1, 4, 1, 0.173286795),
        ("m1", "k=v", 1, 4, 2, 0.0),
        ("m1", "x=5", 1, 4, 1, 0.173286795),
        ("m2", "a/b", 1, 2, 1, 0.34657359),
        ("m2", "k=v", 1, 2, 2, 0.0),
    ]


def test_degenerate_tables(spark):
    empty = corpus_from_rows(spark.createDataFrame([], "doc_id long, text string"))
    assert empty.num_docs().collect()[0].num_docs == 0
    assert S.tfidf(empty).count() == 0

    one = corpus_from_rows(spark.createDataFrame([(1, "a b")], "doc_id long, text string"))
    assert [r.tfidf for r in S.tfidf(one).collect()] == [0.0, 0.0]

    with_null = corpus_from_rows(spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string"))
    rows = S.tfidf(with_null).collect()
    assert with_null.num_docs().collect()[0].num_docs == 2
    assert [round(r.tfidf, 9) for r in rows] == [0.693147181]

    split = corpus_from_rows(spark.createDataFrame([(1, "a"), (1, "a b"), (2, "b")], "doc_id long, text string"))
    got = {(r.doc_id, r.word): (r.doc_size, round(r.tfidf, 9)) for r in S.tfidf(split).collect()}
    assert got[(1, "a")] == (3, 0.46209812)

    null_id = corpus_from_rows(spark.createDataFrame([(1, "a"), (None, "b")], "doc_id long, text string"))
    assert null_id.num_docs().collect()[0].num_docs == 1
    assert [r.tfidf for r in S.tfidf(null_id).collect()] == [0.0]


def test_large_counts_do_not_wrap(spark):
    counts = spark.createDataFrame([("d", "a", 2_000_000_000), ("d", "b", 2_000_000_000)], "doc_id string, word string, word_count long")
    assert C.doc_sizes(counts).collect()[0].doc_size == 4_000_000_000


def test_strategies_agree(spark):
    docs = {"doc1": "a b a\nc", "doc2": "a c", "doc10": "a d d", "e": ""}
    corpus = corpus_of(spark, docs)
    by_join = sorted((r.doc_id, r.word, round(r.tfidf, 12)) for r in S.tfidf(corpus, strategy="join").collect())
    by_window = sorted((r.doc_id, r.word, round(r.tfidf, 12)) for r in S.tfidf(corpus, strategy="window").collect())
    assert by_join == by_window
