"""Deal rows to shards in a shuffled order that can be computed instead of stored.

Rows are numbered in the order of their keys, and a permutation of those
numbers says where each row goes. The permutation is a Feistel network over a
grid just large enough for all numbers; a number that lands outside the range
is sent through again until it falls inside (Black and Rogaway, 2002). Whoever
knows the number of rows and the seed can compute the shard and slot of a row,
and the row that stands in a slot.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termweights.llm.storage import stored

#: An even number, after which both halves of a number are back in their places.
ROUNDS = 6


def _divided(number: Column, by: int) -> Column:
    return F.call_function("div", number, F.lit(by).cast("long"))


@dataclass(frozen=True)
class Permutation:
    """A reproducible permutation of 0..size-1 as column expressions."""

    size: int
    seed: int = 0

    @property
    def grid(self) -> tuple[int, int]:
        """Height and width of the grid; it has fewer cells too many than its height."""
        height = max(1, math.isqrt(self.size))
        return height, max(1, -(-self.size // height))

    def _pass(self, number: Column, back: bool) -> Column:
        """One way through the network, which permutes the whole grid."""
        height, width = self.grid
        rounds = [F.struct(F.lit(self.seed * ROUNDS + k).alias("key"), F.lit((height, width)[k % 2]).cast("long").alias("side")) for k in range(ROUNDS)]

        def forth_step(at: Column, step: Column) -> Column:
            moved = F.pmod(at["one"] + F.pmod(F.xxhash64(step["key"], at["two"]), step["side"]), step["side"])
            return F.struct(at["two"].alias("one"), moved.alias("two"))

        def back_step(at: Column, step: Column) -> Column:
            moved = F.pmod(at["two"] - F.pmod(F.xxhash64(step["key"], at["one"]), step["side"]), step["side"])
            return F.struct(moved.alias("one"), at["one"].alias("two"))

        halves = F.struct(_divided(number, width).alias("one"), F.pmod(number, F.lit(width).cast("long")).alias("two"))
        return F.aggregate(
            F.array(*(rounds[::-1] if back else rounds)), halves, back_step if back else forth_step, lambda at: at["one"] * width + at["two"]
        )

    def _walk(self, number: Column, back: bool) -> Column:
        """Passes until the number is in the range; no walk outside it is longer than there are cells outside."""
        height, width = self.grid
        once, outside = self._pass(number, back), height * width - self.size
        if not outside:
            return once
        again = F.aggregate(
            F.sequence(F.lit(1), F.lit(outside)), once, lambda at, _: F.when(at < self.size, at).otherwise(self._pass(at, back))
        )
        return F.when(once < self.size, once).otherwise(again)

    def place_of(self, number: Column) -> Column:
        """Where the permutation puts a number."""
        return self._walk(number, back=False)

    def number_at(self, place: Column) -> Column:
        """The number that the permutation puts at a place."""
        return self._walk(place, back=True)


def number_rows(df: DataFrame, keys: list[str]) -> tuple[DataFrame, int]:
    """`(row, number)`: the rows of `df` as structs, numbered from 0 in the order of their keys; and how many there are.

    The numbers depend on the rows alone, not on files or partitions, if rows
    with equal keys are equal. Such rows may be many: they are spread over tasks.
    """
    rows = df.select(F.struct("*").alias("row")).withColumn("copy", F.monotonically_increasing_id())
    order = [*(F.col("row").getField(key) for key in keys), F.col("copy")]
    dealt = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = stored(dealt.select("row", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place")), "numbered-rows")
    # Spark's increasing ids count a partition's rows in their lower 33 bits.
    sizes = placed.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = F.broadcast(sizes.select("part", before.alias("start")))
    numbered = placed.join(starts, "part").select("row", (F.col("start") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1))).alias("number"))
    return numbered, placed.count()


def deal_to_shards(df: DataFrame, keys: list[str], shards: int, seed: int = 0) -> DataFrame:
    """Every row of `df` with its `row_number`, `shard` and `slot`; same-named columns are replaced.

    Shards hold as many rows as one another, give or take one, and their slots
    run from 0 without a gap. `keys` name columns that tell different rows
    apart; then the same rows, seed and number of shards always give the same
    order, whatever the files they are read from. Nulls sort first; an empty
    table gives no rows.
    """
    numbered, size = number_rows(df, keys)
    place = Permutation(size, seed).place_of(F.col("number"))
    placed = numbered.select("row", "number", place.alias("place"))
    own = [F.col("row").getField(name).alias(name) for name in df.columns if name not in ("row_number", "shard", "slot")]
    shard = F.pmod("place", F.lit(shards).cast("long")).cast("int")
    return placed.select(*own, F.col("number").alias("row_number"), shard.alias("shard"), _divided(F.col("place"), shards).alias("slot"))


def row_in_slot(shard: Column, slot: Column, rows: int, shards: int, seed: int = 0) -> Column:
    """The `row_number` of the row that `deal_to_shards` puts in a slot, computed without the rows."""
    return Permutation(rows, seed).number_at(slot * shards + shard)


def write_shards(dealt: DataFrame, folder: str) -> None:
    """Write dealt rows as Parquet, a folder for each shard; its files in the order of their names hold its slots in order."""
    dealt.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)
