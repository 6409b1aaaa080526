"""Drop lines that many documents share, found through a sharded minimal perfect hash.

The keys of lines found in enough documents are spread over shards. Each
shard holds a minimal perfect hash of its keys, which maps every key to its
own slot of two compact arrays: a 48-bit fingerprint, which turns away other
keys, and the number of documents. Documents compute their lines' keys and
probe the arrays; no line is joined.

A minimal perfect hash is a list of bit arrays: a key belongs to the first
level where no other key of the shard falls on its bit, and its slot is the
number of set bits before it (Limasset et al., 2017).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweights.llm.storage import bound_batches, stored

SHARD_KEYS = 1 << 16
SHARD_TYPE = "shard long, levels binary, low binary, high binary, counts binary"


def line_keys(text: str | None) -> np.ndarray:
    """One 64-bit key per line, equal for lines equal but for outer ASCII white space and the case of A-Z; 0 if empty."""
    lines = map(bytes.strip, (text or "").encode("utf-8", "replace").lower().split(b"\n"))
    return np.array([(xxhash.xxh3_64_intdigest(line) or 1) if line else 0 for line in lines], np.uint64)


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """A different well-spread 64-bit value of each key for every seed."""
    x = keys ^ np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) & 0xFFFFFFFFFFFFFFFF)
    for multiplier in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(multiplier)
    return x ^ (x >> np.uint64(31))


@dataclass
class PerfectHash:
    """Maps n distinct keys to 0..n-1; any other key gets -1 or an arbitrary slot."""

    levels: list[np.ndarray]

    def __post_init__(self) -> None:
        self.before = []
        total = 0
        for bits in self.levels:
            ones = np.cumsum(bits, dtype=np.uint32)
            self.before.append(ones + np.uint32(total))
            total += int(ones[-1])

    @classmethod
    def build(cls, keys: np.ndarray, room: float = 1.6) -> PerfectHash:
        levels: list[np.ndarray] = []
        while len(keys):
            size = int(len(keys) * room) + 8
            at = (_mixed(keys, len(levels)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(alone)
            keys = keys[~alone[at]]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        out = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for seed, (bits, before) in enumerate(zip(self.levels, self.before)):
            at = (_mixed(keys[left], seed) % np.uint64(len(bits))).astype(np.int64)
            found = bits[at]
            out[left[found]] = before[at[found]].astype(np.int64) - 1
            left = left[~found]
        return out

    def to_bytes(self) -> bytes:
        sizes = np.array([len(self.levels), *map(len, self.levels)], "<u4").tobytes()
        return sizes + b"".join(np.packbits(bits).tobytes() for bits in self.levels)

    @classmethod
    def from_bytes(cls, data: bytes) -> PerfectHash:
        n = int(np.frombuffer(data, "<u4", 1)[0])
        levels, at = [], 4 * (n + 1)
        for size in np.frombuffer(data, "<u4", n, 4).tolist():
            levels.append(np.unpackbits(np.frombuffer(data, np.uint8, (size + 7) // 8, at), count=size).astype(bool))
            at += (size + 7) // 8
        return cls(levels)


@dataclass
class Shard:
    """The perfect hash of one shard's keys with the arrays it indexes."""

    hash: PerfectHash
    low: np.ndarray
    high: np.ndarray
    counts: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray, counts: np.ndarray) -> Shard:
        own = PerfectHash.build(keys)
        slots = own.slots(keys)
        low, high, number = np.zeros(len(keys), "<u4"), np.zeros(len(keys), "<u2"), np.zeros(len(keys), "<u4")
        low[slots], high[slots] = keys & np.uint64(0xFFFFFFFF), (keys >> np.uint64(32)) & np.uint64(0xFFFF)
        number[slots] = np.minimum(counts, 0xFFFFFFFF)
        return cls(own, low, high, number)

    @classmethod
    def from_row(cls, row) -> Shard:
        return cls(PerfectHash.from_bytes(row.levels), *(np.frombuffer(x, kind) for x, kind in ((row.low, "<u4"), (row.high, "<u2"), (row.counts, "<u4"))))

    def documents(self, keys: np.ndarray) -> np.ndarray:
        """How many documents hold each key; 0 for keys that aren't in the shard."""
        slots = self.hash.slots(keys)
        own = (slots >= 0) & (self.low[slots] == (keys & np.uint64(0xFFFFFFFF))) & (self.high[slots] == ((keys >> np.uint64(32)) & np.uint64(0xFFFF)))
        return np.where(own, self.counts[slots], 0)


def _count_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        keys = [np.unique(line_keys(text)) for text in batch["text"]]
        if keys:
            key, documents = np.unique(np.concatenate(keys), return_counts=True)
            yield pd.DataFrame({"key": key[key > 0].view(np.int64), "documents": documents[key > 0]})


def common_lines(docs: DataFrame, min_documents: int) -> DataFrame:
    """`(key, documents)`: keys of the non-empty lines that at least `min_documents` rows of `docs` hold."""
    counted = docs.select("text").mapInPandas(_count_keys, "key long, documents long")
    return counted.groupBy("key").agg(F.sum("documents").alias("documents")).where(F.col("documents") >= min_documents)


def build_index(common: DataFrame, shard_keys: int = SHARD_KEYS) -> tuple[DataFrame, int, int]:
    """The shards of `common (key, documents)` as rows of SHARD_TYPE, their number, and the number of keys."""
    common = stored(common, "common-lines")
    n_keys = common.count()
    n_shards = max(1, -(-n_keys // shard_keys))

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        shard = Shard.build(rows["key"].to_numpy(np.int64).view(np.uint64), rows["documents"].to_numpy(np.int64))
        arrays = (shard.hash.to_bytes(), shard.low.tobytes(), shard.high.tobytes(), shard.counts.tobytes())
        return pd.DataFrame([(rows["shard"].iloc[0], *arrays)], columns=["shard", "levels", "low", "high", "counts"])

    sharded = common.withColumn("shard", F.pmod("key", F.lit(n_shards)))
    return sharded.groupBy("shard").applyInPandas(build, SHARD_TYPE), n_shards, n_keys


def _shards_of(keys: np.ndarray, n_shards: int) -> np.ndarray:
    return keys.view(np.int64) % n_shards


KEPT_TYPE = "text string, n_lines long, n_dropped long"


def _kept(text: str | None, dropped: np.ndarray) -> tuple[str, int, int]:
    lines = (text or "").split("\n")
    n = int(dropped.sum())
    return ("\n".join(line for line, gone in zip(lines, dropped) if not gone) if n else text or ""), len(lines), n


def drop_common_lines(docs: DataFrame, min_documents: int = 10, broadcast_bytes: int = 64 << 20, shard_keys: int = SHARD_KEYS) -> DataFrame:
    """Every row of `docs` without the lines that at least `min_documents` rows hold; adds `n_lines` and `n_dropped`.

    Lines are compared without outer ASCII white space and without the case of
    A-Z; empty lines always stay. `text` holds the other lines, joined by line
    breaks; a null text is one empty line. Each row is one document, repeated
    rows included, whatever its id. Same-named columns are replaced.

    An index of up to `broadcast_bytes` goes to every worker, so documents
    aren't shuffled. Beyond that size, the lines' keys go to the shards
    instead, and busy shards are copied to several tasks.
    """
    bound_batches(docs.sparkSession)
    shards, n_shards, n_keys = build_index(common_lines(docs, min_documents), shard_keys)
    # A key takes ten bytes in the arrays and under one in the hash.
    if 11 * n_keys <= broadcast_bytes:
        kept = _probe_everywhere(docs, shards, n_shards)
    else:
        kept = _probe_by_shard(docs, shards, n_shards)
    return kept.withColumns({"text": F.col("_kept.text"), "n_lines": F.col("_kept.n_lines"), "n_dropped": F.col("_kept.n_dropped")}).drop("_kept")


def _probe_everywhere(docs: DataFrame, shards: DataFrame, n_shards: int) -> DataFrame:
    index = docs.sparkSession.sparkContext.broadcast({row.shard: tuple(row)[1:] for row in shards.collect()})
    opened: dict[int, Shard] = {}

    def probe(texts: pd.Series) -> pd.DataFrame:
        if not opened:
            opened.update((k, Shard.from_row(pd.Series(arrays, ["levels", "low", "high", "counts"]))) for k, arrays in index.value.items())
        keys = [line_keys(text) for text in texts]
        ends = np.cumsum([len(x) for x in keys])
        every = np.concatenate(keys) if keys else np.zeros(0, np.uint64)
        dropped, shard = np.zeros(len(every), bool), _shards_of(every, n_shards)
        for k, own in opened.items():
            at = np.flatnonzero((shard == k) & (every > 0)) if n_shards > 1 else np.flatnonzero(every)
            dropped[at] = own.documents(every[at]) > 0
        return pd.DataFrame(map(_kept, texts, np.split(dropped, ends[:-1])), columns=["text", "n_lines", "n_dropped"])

    return docs.withColumn("_kept", F.pandas_udf(probe, KEPT_TYPE)("text"))


def _text_id(text: str | None) -> bytes:
    return hashlib.sha256((text or "").encode("utf-8", "replace")).digest()[:16]


def _probe_by_shard(docs: DataFrame, shards: DataFrame, n_shards: int, task_keys: int = 1_000_000) -> DataFrame:
    """Which lines of a text go depends on the text alone, so texts, not rows, send their keys to the shards."""

    def keys_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text in batch["text"]:
                keys = np.unique(line_keys(text))
                keys = keys[keys > 0]
                yield pd.DataFrame({"text_id": [_text_id(text)] * len(keys), "key": keys.view(np.int64), "shard": _shards_of(keys, n_shards)})

    def probe(keys: pd.DataFrame, arrays: pd.DataFrame) -> pd.DataFrame:
        if not len(arrays):
            return keys[["text_id", "key"]].iloc[:0]
        return keys.loc[Shard.from_row(arrays.iloc[0]).documents(keys["key"].to_numpy(np.int64).view(np.uint64)) > 0, ["text_id", "key"]]

    def kept(texts: pd.Series, gone: pd.Series) -> pd.DataFrame:
        rows = [_kept(text, np.isin(line_keys(text), np.array([] if keys is None else keys, np.int64).view(np.uint64))) for text, keys in zip(texts, gone)]
        return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])

    probes = stored(docs.select("text").distinct().mapInPandas(keys_of, "text_id binary, key long, shard long"), "line-keys")
    parts = probes.groupBy("shard").agg(F.ceil(F.count(F.lit(1)) / task_keys).alias("parts"))
    dealt = probes.join(parts, "shard").withColumn("part", F.pmod(F.xxhash64("text_id"), F.col("parts")))
    copies = shards.join(parts, "shard").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).drop("parts")
    hits = dealt.groupBy("shard", "part").cogroup(copies.groupBy("shard", "part")).applyInPandas(probe, "text_id binary, key long")
    gone = hits.groupBy("text_id").agg(F.collect_list("key").alias("_gone"))
    text_id = F.substring(F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)), 1, 16)
    joined = docs.withColumn("_text_id", text_id).join(gone.withColumnRenamed("text_id", "_text_id"), "_text_id", "left")
    return joined.withColumn("_kept", F.pandas_udf(kept, KEPT_TYPE)("text", "_gone")).drop("_text_id", "_gone")
