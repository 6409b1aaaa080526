"""Scalar weight expressions: term frequency, inverse document frequency, score.

The IDF ratio num_docs / doc_freq is rounded to a 32-bit float before the
logarithm, as the classic MapReduce formulation of the job divides an int by a
float. The quotient is taken in double and then narrowed: for division that
double rounding is exact, so the result equals the correctly rounded float32
quotient even when num_docs exceeds 2^24.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def term_frequency(word_count: Column | str = "word_count", doc_size: Column | str = "doc_size") -> Column:
    """word_count / doc_size in double precision."""
    return _c(word_count).cast("double") / _c(doc_size).cast("double")


def idf_ratio(num_docs: Column | str = "num_docs", doc_freq: Column | str = "doc_freq", ratio: str = "float") -> Column:
    """num_docs / doc_freq, rounded to float32 (`ratio="float"`) or kept in double."""
    q = _c(num_docs).cast("double") / _c(doc_freq).cast("double")
    if ratio == "float":
        return q.cast("float").cast("double")
    if ratio == "double":
        return q
    raise ValueError(f"ratio must be 'float' or 'double', not {ratio!r}")


def inverse_doc_frequency(
    num_docs: Column | str = "num_docs", doc_freq: Column | str = "doc_freq", ratio: str = "float"
) -> Column:
    """Natural log of the IDF ratio, unsmoothed; 0.0 for a word in every document."""
    return F.log(idf_ratio(num_docs, doc_freq, ratio))


def tfidf(
    word_count: Column | str = "word_count",
    doc_size: Column | str = "doc_size",
    doc_freq: Column | str = "doc_freq",
    num_docs: Column | str = "num_docs",
    ratio: str = "float",
) -> Column:
    """(word_count / doc_size) * ln(num_docs / doc_freq), the term frequency divided first."""
    return term_frequency(word_count, doc_size) * inverse_doc_frequency(num_docs, doc_freq, ratio)


def bm25_word(num_docs: Column) -> Column:
    """What a word found in `doc_freq` documents weighs in BM25."""
    return F.log(1 + (num_docs - F.col("doc_freq") + 0.5) / (F.col("doc_freq") + 0.5))


def bm25_count(average_size: Column, word_count: Column | str = "word_count", k1: float = 1.2, b: float = 0.75) -> Column:
    """What a word's count in a document of `doc_size` tokens weighs in BM25.

    Repetition saturates at `k1 + 1` times the weight of a single occurrence,
    and `b` says how far documents above the average size are marked down.
    """
    damping = k1 * (1 - b + b * F.col("doc_size") / average_size)
    return _c(word_count) * (k1 + 1) / (_c(word_count) + damping)


def bm25(num_docs: Column, average_size: Column, k1: float = 1.2, b: float = 0.75) -> Column:
    """BM25 weight of a word in a document, from `word_count`, `doc_size` and `doc_freq`."""
    return bm25_word(num_docs) * bm25_count(average_size, "word_count", k1, b)
