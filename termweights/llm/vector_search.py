"""Nearest neighbours of vectors through randomly rotated one-bit codes.

Every vector is centred, turned by a random rotation and kept as the signs of
its components, with two numbers: its length and the inner product of its
direction with its own code (Gao and Long, 2024). With them, a code gives an
estimate of the distance to a query and a bound on the estimate's error. Only
vectors whose distance may be among the smallest are then measured exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termweights.llm.storage import bound_batches, stored

BLOCK = 4096
QUERY_BLOCK = 1024
#: Standard errors of the estimate that its bound spans.
ERRORS = 4.0
BLOCK_TYPE = "block long, ids binary, vectors binary, codes binary, lengths binary, products binary"


def usable_vectors(vectors: DataFrame, size: int | None = None) -> DataFrame:
    """`(vec_id, embedding)` of the rows that can be compared.

    Null, empty and zero vectors and those with a null, infinite or NaN
    component go, as do rows without an id and vectors that don't have
    `size` components, by default the most common number.
    """
    x = F.col("embedding")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    kept = vectors.select("vec_id", x.cast("array<double>").alias("embedding")).where(
        F.col("vec_id").isNotNull() & x.isNotNull() & finite & F.exists(x, lambda v: v != 0)
    )
    if size is None:
        common = kept.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
        size = common.n if common else 0
    return kept.where(F.size("embedding") == size)


def rotation(size: int, seed: int = 7) -> np.ndarray:
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def _blocks(centre: np.ndarray, turn: np.ndarray, rows: int):
    """Packs vectors, `rows` at a time, with their codes, lengths and correction products."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), rows):
                part = batch.iloc[at : at + rows]
                ids, vectors = part["vec_id"].to_numpy(np.int64), np.stack(part["embedding"].to_numpy())
                turned = (vectors - centre) @ turn
                lengths = np.linalg.norm(turned, axis=1)
                products = np.abs(turned).sum(1) / np.maximum(lengths, 1e-300) / np.sqrt(vectors.shape[1])
                arrays = (ids, vectors, np.packbits(turned > 0, axis=1), lengths, products)
                yield pd.DataFrame([(int(ids.min()), *(a.tobytes() for a in arrays))], columns=["block", "ids", "vectors", "codes", "lengths", "products"])

    return pack


def _nearest(ids, vectors, codes, lengths, products, query_ids, queries, centre, turn, k) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    size = vectors.shape[1]
    turned = (queries - centre) @ turn
    query_lengths = np.linalg.norm(turned, axis=1)
    signs = np.unpackbits(codes, axis=1, count=size).astype(np.float32) * 2 - 1
    # The inner product of the directions, corrected by how well the code stands for its vector.
    with np.errstate(divide="ignore", invalid="ignore"):
        cosines = (signs @ (turned / np.maximum(query_lengths, 1e-300)[:, None]).T.astype(np.float32)) / (np.sqrt(size) * products[:, None])
        error = ERRORS * np.sqrt(np.maximum(1 - products**2, 0) / max(size - 1, 1)) / products
    cosines, error = np.nan_to_num(cosines, posinf=0, neginf=0), np.nan_to_num(error, nan=2, posinf=2)
    for j, query_id in enumerate(query_ids):
        span = 2 * lengths * query_lengths[j]
        estimate = lengths**2 + query_lengths[j] ** 2 - span * cosines[:, j]
        own = ids == query_id
        estimate[own] = np.inf
        first = np.argpartition(estimate, k)[:k] if len(ids) > k else np.arange(len(ids))
        # The k-th exact distance so far bounds the k-th smallest.
        reach = ((vectors[first] - queries[j]) ** 2).sum(1)[~own[first]]
        limit = reach.max() if len(reach) >= k else np.inf
        chosen = np.flatnonzero((estimate - span * error <= limit * (1 + 1e-6) + 1e-9) & ~own | np.isin(np.arange(len(ids)), first) & ~own)
        exact = np.sqrt(((vectors[chosen] - queries[j]) ** 2).sum(1))
        best = np.lexsort((ids[chosen], exact))[:k]
        yield query_id, ids[chosen][best], exact[best]


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """`(query_id, rank, vec_id, score)`: the k vectors nearest to each of `queries`, both `(vec_id, embedding)`.

    The score is the Euclidean distance; ties go to the smaller vec_id. A
    vector with the query's own id isn't its neighbour. See `usable_vectors`
    for the rows that take no part. Blocks of queries meet blocks of vectors,
    each pair in a task's memory, so neither side is ever whole in one place.
    """
    spark = vectors.sparkSession
    bound_batches(spark)
    usable = stored(usable_vectors(vectors), "usable-vectors")
    first = usable.first()
    if first is None:
        return usable.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    size = len(first.embedding)
    centre = np.array(usable.agg(*(F.avg(F.col("embedding")[i]) for i in range(size))).first(), float)
    turn = rotation(size)
    index = stored(usable.mapInPandas(_blocks(centre, turn, BLOCK), BLOCK_TYPE), "vector-codes")
    asked = usable_vectors(queries, size).dropDuplicates(["vec_id"]).mapInPandas(_blocks(centre, turn, QUERY_BLOCK), BLOCK_TYPE)
    asked = asked.select(F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"))

    # Every block of queries is sent to each of the groups that the vectors' blocks are dealt to.
    groups = max(1, min(index.count(), spark.sparkContext.defaultParallelism * 4))
    dealt = index.withColumn("group", F.pmod(F.xxhash64("block"), F.lit(groups)))
    met = dealt.join(asked.withColumn("group", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long")))), "group")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids, query_ids = np.frombuffer(row.ids, np.int64), np.frombuffer(row.query_ids, np.int64)
                found = _nearest(
                    ids, np.frombuffer(row.vectors).reshape(-1, size), np.frombuffer(row.codes, np.uint8).reshape(len(ids), -1),
                    np.frombuffer(row.lengths), np.frombuffer(row.products), query_ids, np.frombuffer(row.queries).reshape(-1, size), centre, turn, k,
                )
                parts = [pd.DataFrame({"query_id": query, "vec_id": own, "score": score}) for query, own, score in found]
                yield pd.concat(parts) if parts else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    columns = ["ids", "vectors", "codes", "lengths", "products", "query_ids", "queries"]
    near = met.select(columns).mapInPandas(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
