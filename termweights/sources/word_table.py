"""Tables stored for lookup by word: bucketed, so that one word's rows lie in one bucket."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _name(folder: str) -> str:
    return "by_word_" + hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:16]


def write_word_table(df: DataFrame, folder: str, buckets: int = 32) -> DataFrame:
    """Store rows that have a `word` in `folder`, replacing a table there; return the stored table.

    A filter on one word, or on a few, reads their buckets only, and a join on
    `word` needs no shuffle of this side. Rows are dealt to tasks by bucket,
    and the bucket of a very common word is split over several tasks.
    """
    dealt = df.withColumn("_bucket", F.pmod(F.hash("word"), F.lit(buckets))).hint("rebalance", "_bucket").drop("_bucket")
    writer = dealt.write.mode("overwrite").format("parquet").bucketBy(buckets, "word").sortBy("word")
    writer.option("path", folder).saveAsTable(_name(folder))
    return df.sparkSession.table(_name(folder))


def open_word_table(spark: SparkSession, folder: str, buckets: int = 32) -> DataFrame:
    """A table written by `write_word_table`, also in a session that doesn't know it yet; `buckets` as written."""
    if not spark.catalog.tableExists(_name(folder)):
        columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in spark.read.parquet(folder).schema)
        location = folder.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"CREATE TABLE {_name(folder)} ({columns}) USING parquet CLUSTERED BY (word) SORTED BY (word) INTO {buckets} BUCKETS LOCATION '{location}'")
    return spark.table(_name(folder))
