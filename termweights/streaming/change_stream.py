"""Keeping the chunk documents and their scores current as change events stream in.

The stream keeps, per document, the winning change so far: the maximum of
(changed_at, change_id, op, text), which arrival order, lateness and
redelivery cannot change. Each micro-batch's updated winners go through the
exactly-once changelog sink; then the merged document table is rewritten
from the base documents and all winners. Scores are global (a new document
changes the document count and so every score), so they are computed from
the merged table when read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweights import session
from termweights.operators import changes as CH
from termweights.operators import scoring as S
from termweights.plans.change_jobs import read_stored_documents, write_documents
from termweights.sources.tables import read_chunk_corpus
from termweights.streaming import changelog
from termweights.streaming.line_stream import job_root, use_rocksdb_state


def _winner_columns() -> list[str]:
    return ["change_id", "changed_at", "op", "text"]


def streaming_incremental_scores(
    spark: SparkSession, tables_dir: str, output_root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """`(doc_id, word, word_count, doc_size, doc_freq, tfidf)` of the merged collection."""
    root = job_root(spark, "streaming_incremental_scores", tables_dir, output_root)
    changes = changelog.table_stream(spark, tables_dir, "doc_changes", max_files_per_trigger)
    winners = changes.groupBy("doc_id").agg(
        F.max(F.struct("changed_at", "change_id", CH.normalized_op("op").alias("op"), "text")).alias("_w")
    ).select("doc_id", "_w.change_id", "_w.changed_at", "_w.op", "_w.text")
    sink = changelog.batch_writer(root + "/winners")

    def refresh_documents() -> None:
        base = read_chunk_corpus(spark, tables_dir)
        if session.path_exists(spark, root + "/winners"):
            latest = changelog.current(spark, root + "/winners", ["doc_id"], _winner_columns())
            base, _ = CH.apply_changes(base, latest)
        write_documents(base, root + "/documents")

    def apply(batch: DataFrame, batch_id: int) -> None:
        sink(batch, batch_id)
        refresh_documents()

    use_rocksdb_state(spark)
    writer = (
        winners.writeStream.outputMode("update")
        .foreachBatch(apply)
        .option("checkpointLocation", root + "/checkpoint")
    )
    changelog.run_to_end(writer)
    if not session.path_exists(spark, root + "/documents"):
        refresh_documents()
    return S.tfidf(read_stored_documents(spark, root + "/documents"))
