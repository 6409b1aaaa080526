"""Jobs that store the collection for searches; the small collections are made up."""

from __future__ import annotations

import random

import pytest

from termweights.corpus import corpus_from_rows
from termweights.operators import corrections, phrases, posting_blocks
from termweights.operators import scoring as S
from termweights.plans import table_jobs
from termweights.sources.word_table import open_word_table, write_word_table


def test_searches_skip_blocks_and_find_the_same(spark):
    rng = random.Random(1)
    # Few documents are short or repeat a word, so most blocks can't hold the best ones.
    texts = [f"common {'rare ' * (i % 50 == 0)}" + "filler " * (1 if i in (70, 300, 301) else rng.randint(50, 60)) for i in range(1000)] + ["other"] * 1000
    corpus = corpus_from_rows(spark.createDataFrame([(7 * i, text) for i, text in enumerate(texts)], "doc_id long, text string"))
    scores = S.tfidf(corpus).cache()
    blocks = posting_blocks.build_blocks(scores, corpus.num_docs(), size=16).cache()
    searched = spark.createDataFrame([(1, "common"), (2, "common"), (2, "rare"), (3, "nowhere")], "query_id long, word string")
    needed = posting_blocks.needed_blocks(blocks, searched, k=3)
    assert needed.where("query_id = 1").count() < 0.2 * blocks.where("word = 'common'").count()
    found = posting_blocks.search_blocks(blocks, searched, k=3)
    expected = table_jobs.best_documents(searched, scores.selectExpr("word", "doc_id", "tfidf as weight"), 3)
    assert [(r.query_id, r.rank, r.doc_id) for r in found.orderBy("query_id", "rank").collect()] == [(r.query_id, r.rank, r.doc_id) for r in expected.orderBy("query_id", "rank").collect()]


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().explainString(df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


def test_a_word_is_looked_up_in_one_bucket(spark, tmp_out):
    rows = [(f"word{i % 500}", i) for i in range(5000)]
    written = write_word_table(spark.createDataFrame(rows, "word string, doc_id long"), tmp_out + "/it's", buckets=8)
    assert sorted(map(tuple, written.collect())) == sorted(rows)
    for name in [table.name for table in spark.catalog.listTables() if table.name.startswith("by_word_")]:
        spark.sql(f"DROP TABLE {name}")
    table = open_word_table(spark, tmp_out + "/it's", buckets=8)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    # Plans name the buckets they read only with this off.
    spark.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", False)
    try:
        one = table.where("word = 'word7'")
        assert "SelectedBucketsCount: 1 out of 8" in _plan(one) and one.count() == 10
        joined = table.join(table.selectExpr("word", "doc_id as other"), "word")
        assert "Exchange" not in _plan(joined) and joined.count() == 50_000
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.sources.bucketing.autoBucketedScan.enabled")


def test_phrases_overlap_and_stay_within_a_row(spark):
    rows = spark.createDataFrame([(1, 1, "a b a b  a"), (2, 1, "b\ta"), (3, 2, "a"), (4, 2, "b a."), (5, 3, None)], "row_id long, doc_id long, text string")
    asked = [(1, "a b a"), (2, " a  b a "), (3, "a"), (4, "b a"), (5, ""), (6, None), (7, "a a"), (8, "b a b"), (9, "zebra a")]
    found = phrases.find_phrases(phrases.position_index(rows), spark.createDataFrame(asked, "phrase_id long, phrase string"))
    assert sorted(map(tuple, found.collect())) == [(1, 1, 2), (2, 1, 2), (3, 1, 4), (3, 2, 1), (4, 1, 3), (8, 1, 1)]


def test_only_neighbours_in_phrases_are_indexed(spark):
    rows = spark.createDataFrame([(1, 1, "a b c a c"), (2, 1, "b a")], "row_id long, doc_id long, text string")
    typed = spark.createDataFrame([(1, "a b c"), (2, "c")], "phrase_id long, phrase string")
    index = phrases.position_index(rows, typed)
    assert sorted((r.word, r.next, r.row_id, sorted(r.positions)) for r in index.collect()) == [("a", "b", 1, [0]), ("b", "c", 1, [1]), ("c", "", 1, [2, 4])]
    assert sorted(map(tuple, phrases.find_phrases(index, typed).collect())) == [(1, 1, 1), (2, 1, 2)]


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def _closest(word: str, known: dict[str, int]) -> tuple:
    def fold(w):
        return w.lower().replace("ς", "σ")

    near = min(((_distance(fold(word), fold(other)), -n, other.encode(), other) for other, n in known.items()), default=(9,))
    return (word, near[3], near[0], -near[1]) if near[0] <= 2 else (word, None, None, None)


def test_corrections_match_a_comparison_with_all_words(spark):
    rng = random.Random(2)
    known = {"".join(rng.choices("abcÉσ中", k=rng.choice([1, 1, 2, 3, 4, 5, 8, 13]))): rng.randint(1, 4) for _ in range(300)}
    asked = {"".join(rng.choices("abcéς中d", k=rng.choice([1, 2, 2, 3, 4, 5, 8, 13]))) for _ in range(150)} - set(known) | {"d", "dd", "ddd", "x" * 3000}
    frequencies = spark.createDataFrame(list(known.items()), "word string, doc_freq long")
    found = corrections.suggest(spark.createDataFrame([(word,) for word in asked], "word string"), frequencies)
    assert sorted(map(tuple, found.collect())) == sorted(_closest(word, known) for word in asked)
    assert {row.suggestion for row in corrections.suggest(frequencies.select("word"), frequencies.where("false")).collect()} == {None}
