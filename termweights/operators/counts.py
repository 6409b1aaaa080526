"""Counting operators: tokens, term counts, document sizes and frequencies.

All of them are plain DataFrame aggregations, so Spark combines partial
counts on the map side before any shuffle. Group totals are returned to their
rows by joining the (small) aggregate back on its key rather than by a window:
a window sends every row of a key to one task, which a very common word or a
very large document would overload. With adaptive execution on, a join side
that turns out small at run time is broadcast, and a skewed partition of the
large side is split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termweights.corpus import Corpus
from termweights.functions.tokens import split_parts


def tokenize(rows: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row `(doc_id, word)` per token occurrence of every text row."""
    parts = rows.select(F.col(id_col).alias("doc_id"), F.explode(split_parts(text_col)).alias("word"))
    return parts.where(F.col("word") != "")


def corpus_size(corpus: Corpus) -> DataFrame:
    """One-row `(num_docs)`, counting documents that have no tokens."""
    return corpus.num_docs()


def term_counts(tokens: DataFrame) -> DataFrame:
    """`(doc_id, word, word_count)`: occurrences of each word in each document."""
    return tokens.groupBy("doc_id", "word").agg(F.count(F.lit(1)).alias("word_count"))


def corpus_term_counts(corpus: Corpus) -> DataFrame:
    """Term counts of every document of a corpus."""
    return term_counts(tokenize(corpus.rows))


def doc_sizes(counts: DataFrame) -> DataFrame:
    """`(doc_id, doc_size)`: token occurrences per document with at least one token."""
    return counts.groupBy("doc_id").agg(F.sum("word_count").cast("long").alias("doc_size"))


def doc_frequencies(counts: DataFrame) -> DataFrame:
    """`(word, doc_freq)`: documents containing each word.

    Term-count rows are unique per (document, word), so counting rows per
    word counts documents. Reading `word_count` keeps the columns the same as
    where the counts themselves are used, so one shuffle can serve both.
    """
    return counts.groupBy("word").agg(F.count_if(F.col("word_count") > 0).alias("doc_freq"))


def with_doc_size(counts: DataFrame, strategy: str = "join") -> DataFrame:
    """Add `doc_size`, the document's token total, to every term-count row.

    `strategy="join"` aggregates sizes and joins them back (skew-safe);
    `"window"` sums over a window partitioned by document, which avoids the
    join but puts each document in one task.
    """
    if strategy == "window":
        return counts.withColumn("doc_size", F.sum("word_count").over(Window.partitionBy("doc_id")).cast("long"))
    if strategy == "join":
        return counts.join(doc_sizes(counts), "doc_id")
    raise ValueError(f"unknown strategy {strategy!r}")


def with_doc_freq(counts: DataFrame, strategy: str = "join") -> DataFrame:
    """Add `doc_freq`, the word's document frequency, to every term-count row.

    As for `with_doc_size`: `"join"` joins the per-word aggregate back and
    copes with words found in most documents; `"window"` counts over a window
    partitioned by word.
    """
    if strategy == "window":
        return counts.withColumn("doc_freq", F.count(F.lit(1)).over(Window.partitionBy("word")))
    if strategy == "join":
        return counts.join(doc_frequencies(counts), "word")
    raise ValueError(f"unknown strategy {strategy!r}")


def with_num_docs(df: DataFrame, num_docs: DataFrame | int) -> DataFrame:
    """Attach the scalar `num_docs` to every row.

    `num_docs` is either a known integer or the one-row frame of
    `corpus_size`, which becomes a scalar subquery: Spark computes it once
    and ships the single value to every task.
    """
    return df.withColumn("num_docs", num_docs_column(num_docs))


def num_docs_column(num_docs: DataFrame | int):
    """A Column holding the scalar document count."""
    if isinstance(num_docs, int):
        return F.lit(num_docs).cast("long")
    return num_docs.select(F.col("num_docs").cast("long")).scalar()
