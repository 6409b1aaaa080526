"""Measure how far the wording of sources diverges within each language.

Every group of documents, one for each language and source, has an array of
(term id, count) sorted by term id, cut at fixed ids into blocks. The blocks of
two groups meet in one task for each pair: the shorter array's ids are searched
in the longer one, and terms of both, of one and of neither group are priced,
in both directions. A hot group or a large vocabulary only makes more blocks.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termweights.llm.sharding import number_rows
from termweights.llm.storage import bound_batches, stored

#: A term is a run of characters other than ASCII controls, digits, blanks and punctuation.
TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
COUNTED_AT_ONCE = 250_000
#: Term ids in a block, so that an id takes two bytes within it.
BLOCK = 1 << 16
UNIT = 1_000_000_000


def _count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: dict[tuple, Counter] = defaultdict(Counter)
    documents: dict[tuple, Counter] = defaultdict(Counter)

    def rows() -> pd.DataFrame:
        made = [(*group, term, n, documents[group][term]) for group, own in counts.items() for term, n in own.items()]
        counts.clear()
        documents.clear()
        return pd.DataFrame(made, columns=["lang", "source", "term", "n", "documents"])

    for batch in batches:
        for lang, source, text in zip(batch["lang"], batch["source"], batch["text"]):
            terms = TERM.findall(text.encode("utf-8", "replace").lower().decode())
            counts[lang, source].update(terms)
            documents[lang, source].update(set(terms))
        if sum(map(len, counts.values())) >= COUNTED_AT_ONCE:
            yield rows()
    yield rows()


def share(count: Column, total: Column, n_terms: Column) -> Column:
    """The smoothed share of a term in billionths, at least 1: floor(UNIT * (count + 1) / (total + terms)) + 1."""
    return 1 + F.call_function("div", (count + 1).cast("decimal(19,0)") * F.lit(UNIT), F.greatest(total + n_terms, F.lit(1)))


def _shares(counts: np.ndarray, total: int) -> np.ndarray:
    """As `share`, for a group's total with the number of terms added; in three steps, so that no product leaves 64 bits."""
    left, out = counts.astype(np.int64) + 1, np.zeros(len(counts), np.int64)
    for _ in range(3):
        left = left * 1000
        out = out * 1000 + left // total
        left %= total
    return out + 1


def divergence(own: Column, other: Column) -> Column:
    """The squared difference of two shares by the second, rounded down."""
    return F.call_function("div", (own - other) * (own - other), other)


def _divergences(own: np.ndarray, other: np.ndarray) -> int:
    return int(((own - other) ** 2 // other).sum())


def _pack(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("id")
    counts = rows["n"].to_numpy()
    key = rows.iloc[0]
    packed = ((rows["id"] % BLOCK).to_numpy("<u2").tobytes(), counts.astype(np.min_scalar_type(counts.max())).tobytes())
    return pd.DataFrame([(key["lang"], key["source"], key["block"], *packed)], columns=["lang", "source", "block", "ids", "counts"])


def _opened(side: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    if not len(side):
        return np.zeros(0, "<u2"), np.zeros(0, np.int64)
    ids = np.frombuffer(side["ids"].iloc[0], "<u2")
    data = side["counts"].iloc[0]
    return ids, np.frombuffer(data, f"<u{len(data) // len(ids)}").astype(np.int64)


def _merge(one: pd.DataFrame, two: pd.DataFrame) -> pd.DataFrame:
    """What a block of terms adds to the divergence of two groups, in both directions, and how many of its terms either has."""
    key = (one if len(one) else two).iloc[0]
    (ids, counts), (other_ids, other_counts) = _opened(one), _opened(two)
    totals = int(key["one_total"]), int(key["two_total"])
    # Each search starts where the last one ended, as both arrays are sorted.
    short, long = (ids, other_ids) if len(ids) <= len(other_ids) else (other_ids, ids)
    at = np.searchsorted(long, short)
    shared = at < len(long)
    shared[shared] = long[at[shared]] == short[shared]
    in_short, in_long = np.flatnonzero(shared), at[shared]
    mine, others = (in_short, in_long) if short is ids else (in_long, in_short)
    p, q = _shares(counts, totals[0]), _shares(other_counts, totals[1])
    p_none, q_none = (_shares(np.zeros(1, np.int64), total) for total in totals)
    only_p, only_q = np.delete(p, mine), np.delete(q, others)
    there = _divergences(p[mine], q[others]) + _divergences(only_p, q_none) + _divergences(p_none, only_q)
    back = _divergences(q[others], p[mine]) + _divergences(q_none, only_p) + _divergences(only_q, p_none)
    return pd.DataFrame([(key["lang"], key["one"], key["two"], there, back, len(ids) + len(other_ids) - len(mine))], columns=["lang", "one", "two", "there", "back", "priced"])


def _ranked(rows: DataFrame, most: int | None = None) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), F.asc("item"))
    ranked = rows.withColumn("rank", F.row_number().over(order))
    return ranked if most is None else ranked.where(F.col("rank") <= most)


def _pair_values(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """`(lang, source, item, value)`: the divergence of each group from every other source of its language."""
    arrays = kept.select("lang", "source", "id", "n", F.call_function("div", F.col("id"), F.lit(BLOCK)).alias("block"))
    arrays = stored(arrays.groupBy("lang", "source", "block").applyInPandas(_pack, "lang string, source string, block long, ids binary, counts binary"), "term-arrays")
    one, two = (
        groups.select("lang", F.col("source").alias(side), (F.col("total") + F.col("n_terms")).alias(f"{side}_total"), "n_terms") for side in ("one", "two")
    )
    pairs = stored(one.join(two.drop("n_terms"), "lang").where("one < two"), "source-pairs")
    columns = ("lang", "one", "two", "block", "ids", "counts", "one_total", "two_total")
    sides = [
        arrays.withColumnRenamed("source", side).join(pairs, ["lang", side]).select(*(F.col(name).alias(name) for name in columns)).groupBy(*columns[:4])
        for side in ("one", "two")
    ]
    merged = sides[0].cogroup(sides[1]).applyInPandas(_merge, "lang string, one string, two string, there long, back long, priced long")
    sums = merged.groupBy("lang", "one", "two").agg(*(F.sum(name).alias(name) for name in ("there", "back", "priced")))
    whole = pairs.join(sums, ["lang", "one", "two"], "left").na.fill(0, ["there", "back", "priced"])
    p, q = (share(F.lit(0), F.col(f"{side}_total"), F.lit(0)) for side in ("one", "two"))
    absent = F.col("n_terms") - F.col("priced")
    both = F.array(
        F.struct(F.col("one").alias("source"), F.col("two").alias("item"), (F.col("there") + absent * divergence(p, q)).alias("value")),
        F.struct(F.col("two").alias("source"), F.col("one").alias("item"), (F.col("back") + absent * divergence(q, p)).alias("value")),
    )
    return whole.select("lang", F.explode(both).alias("of")).select("lang", "of.*")


def compare_sources(docs: DataFrame, min_documents: int = 3, terms: int = 200) -> DataFrame:
    """`(lang, source, part, item, value, rank)`: how each source's wording diverges, and by which terms.

    Rows of part `pair` give, for every other source of the language, the sum
    over the language's terms of (p - q)^2 / q, each rounded down, where p and
    q are the smoothed shares of the term in the source and in the other one,
    in billionths. Rows of part `term` give the `terms` terms that stand out most
    from the language as a whole. A language's terms are those in at least
    `min_documents` of its documents; A-Z are compared in lower case.

    Null texts, languages and sources are read as empty ones, each row counts
    as a document, and groups without any term take part. All results are exact.
    """
    bound_batches(docs.sparkSession)
    texts = docs.select(*(F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("lang", "source", "text")))
    counted = texts.mapInPandas(_count_terms, "lang string, source string, term string, n long, documents long")
    counts = stored(counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")), "source-terms")
    known = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("documents").alias("documents")).where(F.col("documents") >= min_documents)
    numbered, _ = number_rows(known.select("lang", "term", "lang_n"), ["lang", "term"])
    known = numbered.select("row.*", F.col("number").alias("id"))
    kept = stored(counts.select("lang", "source", "term", "n").join(known, ["lang", "term"]), "kept-terms")

    languages = known.groupBy("lang").agg(F.count(F.lit(1)).alias("n_terms"), F.sum("lang_n").alias("lang_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(languages, "lang", "left")
    groups = stored(groups.na.fill(0, ["total", "n_terms", "lang_total"]), "source-totals")

    p, q = share(F.col("n"), F.col("total"), F.col("n_terms")), share(F.col("lang_n"), F.col("lang_total"), F.col("n_terms"))
    priced = kept.join(groups, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q"))
    standing_out = priced.where("p > q").select("lang", "source", "item", divergence(F.col("p"), F.col("q")).alias("value"))
    parts = {"pair": _ranked(_pair_values(kept, groups)), "term": _ranked(standing_out, terms)}
    pair, term = (rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank") for part, rows in parts.items())
    return pair.unionByName(term)
