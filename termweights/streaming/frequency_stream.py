"""Document frequencies kept current from a change feed, by signed changes.

Every micro-batch compares the documents that it touches with the versions
stored before, and adds to the store what the change takes from and gives to
each word. No other document is read, and nothing stored is rewritten:

    versions/batch=N/part=P   (doc_id, changed_at, change_id, exists)
    words/batch=N/part=P      (doc_id, word), the distinct words of those versions
    changes/batch=N           (word, change), and the change in documents under a null word
    totals/batch=N            (word, total), the sum of all changes up to N

Batch 0 holds the documents that the feed starts from. Parts are chosen by
document, so only those with touched documents are searched for earlier
versions. Totals are written once in a while, so that readers add up few
changes. A batch reads only earlier batches and replaces its own folders, so a
replay after a failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweights import session
from termweights.corpus import Corpus
from termweights.functions.tokens import token_array
from termweights.operators.changes import latest_changes
from termweights.sources.tables import read_chunk_corpus
from termweights.streaming import changelog
from termweights.streaming.line_stream import job_root

PARTS = 64


def _part(doc_id: str = "doc_id"):
    return F.pmod(F.xxhash64(doc_id), F.lit(PARTS)).alias("part")


def _distinct_words(rows: DataFrame) -> DataFrame:
    return rows.select("doc_id", F.explode(F.array_distinct(token_array("text"))).alias("word")).distinct()


def _write(df: DataFrame, root: str, table: str, batch: int, *partitions: str) -> None:
    df.write.mode("overwrite").partitionBy(*partitions).parquet(f"{root}/{table}/batch={batch}")


def _complete_batches(spark: SparkSession, root: str, table: str) -> list[int]:
    folders = session.folder_names(spark, f"{root}/{table}")
    return sorted(n for n in (int(name.removeprefix("batch=")) for name in folders) if session.path_exists(spark, f"{root}/{table}/batch={n}/_SUCCESS"))


def _read(spark: SparkSession, root: str, table: str, batches: list[int], schema: str) -> DataFrame:
    folders = [f"{root}/{table}/batch={n}" for n in batches]
    return spark.read.schema(schema).option("basePath", f"{root}/{table}").parquet(*folders)


def _changes(spark: SparkSession, root: str, after: int, upto: int) -> DataFrame:
    batches = [n for n in _complete_batches(spark, root, "changes") if after < n <= upto]
    if not batches:
        return spark.createDataFrame([], "word string, change long")
    return _read(spark, root, "changes", batches, "word string, change long, batch int").select("word", "change")


def _totals(spark: SparkSession, root: str, upto: int = 1 << 31) -> DataFrame:
    """`(word, total)` of all batches up to a given one, from the totals stored before it and the changes since."""
    last = [n for n in _complete_batches(spark, root, "totals") if n < upto][-1:]
    changes = _changes(spark, root, last[0] if last else -1, upto)
    if last:
        changes = changes.unionByName(_read(spark, root, "totals", last, "word string, total long, batch int").select("word", F.col("total").alias("change")))
    return changes.groupBy("word").agg(F.sum("change").alias("total")).where("total != 0")


def store_base(corpus: Corpus, root: str) -> None:
    """Store the documents that a feed starts from as batch 0, unless that has been done."""
    spark = corpus.rows.sparkSession
    if 0 in _complete_batches(spark, root, "changes"):
        return
    first = F.lit(None).cast("timestamp").alias("changed_at"), F.lit(None).cast("long").alias("change_id")
    _write(corpus.doc_ids.select("doc_id", *first, F.lit(True).alias("exists"), _part()), root, "versions", 0, "part")
    _write(_distinct_words(corpus.rows).select("doc_id", "word", _part()), root, "words", 0, "part")
    words = _read(spark, root, "words", [0], "doc_id long, word string, batch int, part int").groupBy("word").agg(F.count(F.lit(1)).alias("change"))
    size = _read(spark, root, "versions", [0], "doc_id long, batch int, part int").agg(F.count(F.lit(1)).alias("change"))
    _write(words.unionByName(size.select(F.lit(None).cast("string").alias("word"), "change")), root, "changes", 0)


def apply_changes(events: DataFrame, root: str, batch: int, totals_every: int = 16) -> None:
    """Add a batch of change events, numbered from 1, to the store.

    Of a document's events the one with the latest changed_at counts, ties
    going to the larger change_id; an event that isn't newer than the stored
    version changes nothing, so repeated and late ones are harmless.
    """
    spark = events.sparkSession
    newest = session.stored(latest_changes(events).withColumn("part", _part()), "newest-changes")
    parts = [row.part for row in newest.select("part").distinct().collect()]
    earlier = [n for n in _complete_batches(spark, root, "versions") if n < batch]
    versions = _read(spark, root, "versions", earlier, "doc_id long, changed_at timestamp, change_id long, exists boolean, batch int, part int")
    touched = versions.where(F.col("part").isin(parts)).join(newest.select("doc_id"), "doc_id", "left_semi")
    old = touched.groupBy("doc_id").agg(F.max(F.struct("batch", "changed_at", "change_id", "exists")).alias("old"))
    stored_key, own_key = F.struct("old.changed_at", "old.change_id"), F.struct("changed_at", "change_id")
    accepted = newest.join(old, "doc_id", "left").where(F.col("old.changed_at").isNull() | (own_key > stored_key))
    accepted = session.stored(accepted.withColumn("exists", F.col("op") == "upsert"), "accepted-changes")

    _write(accepted.select("doc_id", "changed_at", "change_id", "exists", "part"), root, "versions", batch, "part")
    given = _distinct_words(accepted.where("exists")).select("doc_id", "word", _part())
    _write(given, root, "words", batch, "part")
    words = _read(spark, root, "words", earlier, "doc_id long, word string, batch int, part int").where(F.col("part").isin(parts))
    taken = words.join(accepted.where("old.exists").select("doc_id", F.col("old.batch").alias("batch")), ["doc_id", "batch"])
    size = accepted.select(F.lit(None).cast("string").alias("word"), (F.col("exists").cast("long") - F.coalesce(F.col("old.exists"), F.lit(False)).cast("long")).alias("change"))
    signed = given.select("word", F.lit(1).cast("long").alias("change")).unionByName(taken.select("word", F.lit(-1).cast("long").alias("change"))).unionByName(size)
    _write(signed.groupBy("word").agg(F.sum("change").alias("change")).where("change != 0"), root, "changes", batch)
    if batch % totals_every == 0:
        _write(_totals(spark, root, batch), root, "totals", batch)


def current_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """`(word, doc_freq, num_docs)` after all batches."""
    totals = _totals(spark, root)
    size = totals.where("word is null").agg(F.coalesce(F.max("total"), F.lit(0)).cast("long").alias("n")).scalar()
    return totals.where("word is not null").select("word", F.col("total").alias("doc_freq"), size.alias("num_docs"))


def maintained_doc_frequencies(
    spark: SparkSession, tables_dir: str, output_root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """`(word, doc_freq, num_docs)` of the chunk documents after all changes that have streamed in."""
    root = job_root(spark, "maintained_doc_frequencies", tables_dir, output_root)
    store_base(read_chunk_corpus(spark, tables_dir), root + "/store")
    changes = changelog.table_stream(spark, tables_dir, "doc_changes", max_files_per_trigger)
    writer = changes.writeStream.foreachBatch(lambda events, n: apply_changes(events, root + "/store", n + 1)).option("checkpointLocation", root + "/checkpoint")
    changelog.run_to_end(writer)
    return current_frequencies(spark, root + "/store")
