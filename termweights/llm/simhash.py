"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Pairs are found by the pigeonhole principle. Cut into b blocks, two
fingerprints that differ in at most d bits agree on at least b - d of them,
so they share one of the choices of b - d blocks. Fingerprints are joined on
those choices, and the Hamming distance is then checked in full. With b three
above d, a choice holds 32 of the 64 bits, so that even of billions of
fingerprints few share one by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweights.llm.storage import bound_batches, stored
from termweights.operators.components import connected_components

SEED = 42
SHINGLES_AT_ONCE = 1 << 16
TILE = 2048


def fingerprint(text: str | None, words_per_shingle: int) -> int:
    """64 bits: each is set if it is set in over half of the shingles' hashes.

    Words are runs without ASCII white space, with A-Z in lower case. Shingles
    repeat as they do in the text; fewer words than a shingle has are one
    shingle, and a text without words (or null) has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined, width = b" ".join(words), min(words_per_shingle, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - width + 1].tolist()
    ends, hashed = ends[width - 1 :].tolist(), xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for i in range(0, len(starts), SHINGLES_AT_ONCE):
        part = slice(i, i + SHINGLES_AT_ONCE)
        values = np.array([hashed(joined[a:b], SEED) for a, b in zip(starts[part], ends[part])], ">u8")
        ones += np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big")


def with_fingerprints(docs: DataFrame, words_per_shingle: int = 3, name: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of `text` as a signed 64-bit number."""
    bound_batches(docs.sparkSession)

    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(text, words_per_shingle) for text in texts], np.uint64).view(np.int64))

    return docs.withColumn(name, F.pandas_udf(fingerprints, "long")("text"))


def _blocks(n_blocks: int, max_bits: int) -> list[int]:
    """Masks of every choice of `n_blocks - max_bits` blocks of the 64 bits."""
    edges = [round(64 * i / n_blocks) for i in range(n_blocks + 1)]
    own = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(own, n_blocks - max_bits)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _linked(values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join whatever chains of close values join: from each value to the first of its component."""
    group, bits = np.arange(len(values)), values.view(np.uint64)
    unseen = np.ones(len(values), bool)
    for first in range(len(values)):
        if not unseen[first]:
            continue
        unseen[first] = False
        front = [first]
        while front:
            at = front.pop()
            near = np.flatnonzero(unseen & (np.bitwise_count(bits ^ bits[at]) <= max_bits))
            group[near], unseen[near] = first, False
            front.extend(near.tolist())
    moved = np.flatnonzero(group != np.arange(len(values)))
    return values[moved], values[group[moved]]


def close_links(fingerprints: DataFrame, max_bits: int = 3, more_blocks: int = 3, tile: int = TILE) -> DataFrame:
    """`(src, dst)`: links between distinct values of `fingerprint` that differ in at most `max_bits` bits.

    Chains of the links join exactly the values that chains of close pairs
    join, but the pairs of a group aren't all listed. Values that share a
    block choice are compared in tiles of about `tile` values a side, so a
    very common choice is spread over many tasks. There are `more_blocks`
    blocks more than bits that may differ.
    """
    values = stored(fingerprints.select("fingerprint").distinct(), "fingerprints")
    masks = _blocks(max_bits + more_blocks, max_bits)
    keys = F.array(*(F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("bits")) for i, m in enumerate(masks)))
    keyed = values.select("fingerprint", F.explode(keys).alias("key")).select("fingerprint", "key.*")
    shared = keyed.groupBy("choice", "bits").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    tiles = F.ceil(F.col("n") / tile)
    tiled = keyed.join(shared, ["choice", "bits"]).select(
        "choice", "bits", "fingerprint", tiles.alias("tiles"), F.pmod(F.xxhash64("fingerprint"), tiles).alias("own")
    )
    paired = tiled.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
    compared = paired.groupBy("choice", "bits", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b")).agg(
        F.collect_list("fingerprint").alias("values")
    )

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [_linked(np.array(values, np.int64), max_bits) for values in batch["values"]]
            if found:
                yield pd.DataFrame({"src": np.concatenate([a for a, _ in found]), "dst": np.concatenate([b for _, b in found])})

    return compared.select("values").mapInPandas(link, "src long, dst long").distinct()


def near_duplicates(docs: DataFrame, words_per_shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """`(doc_id, fingerprint, component_id)`: the smallest doc_id that chains of close fingerprints reach from each row.

    Equal fingerprints count once in the search, however many documents have
    them. Null and empty texts have fingerprint 0 and are linked like others;
    rows with a null doc_id take part and may get another row's id. Repeated
    rows are returned as often as they occur.
    """
    marked = stored(with_fingerprints(docs.select("doc_id", "text"), words_per_shingle).drop("text"), "document-fingerprints")
    groups = connected_components(close_links(marked, max_bits)).select(F.col("node").alias("fingerprint"), "component")
    firsts = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).join(groups, "fingerprint", "left")
    component: Column = F.coalesce("component", "fingerprint")
    firsts = stored(firsts.select("fingerprint", "first", component.alias("component")), "fingerprint-groups")
    names = firsts.groupBy("component").agg(F.min("first").alias("component_id"))
    return marked.join(firsts.join(names, "component").select("fingerprint", "component_id"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_each(docs: DataFrame, words_per_shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """The rows of `docs` whose doc_id is the smallest of its near-duplicates, once each; rows with a null id all stay."""
    found = stored(near_duplicates(docs, words_per_shingle, max_bits).where("doc_id is not null"), "near-duplicates")
    copies = found.where("doc_id != component_id").select("doc_id").distinct()
    repeated = found.where("doc_id = component_id").groupBy("doc_id").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("doc_id")
    single = docs.join(copies.unionByName(repeated), "doc_id", "left_anti").select(docs.columns)
    # Few ids are repeated, so only their rows are compared.
    return single.unionByName(docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns))
