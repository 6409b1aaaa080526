"""Jobs that merge the `doc_changes` feed into the `doc_chunks` documents."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweights import session
from termweights.corpus import Corpus
from termweights.functions.tokens import token_array
from termweights.operators import changes as CH
from termweights.operators import scoring as S
from termweights.sources.tables import read_chunk_corpus, read_table

DEFAULT_AS_OF = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def _changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "doc_changes").select("change_id", "doc_id", "op", "text", "changed_at")


def merged_collection(spark: SparkSession, tables_dir: str, as_of=None) -> tuple[Corpus, DataFrame]:
    """The chunk documents after the change feed (up to `as_of` if given)."""
    as_of_col = None if as_of is None else F.lit(as_of).cast("timestamp")
    latest = CH.latest_changes(_changes(spark, tables_dir), as_of_col)
    return CH.apply_changes(read_chunk_corpus(spark, tables_dir), latest)


def write_documents(corpus: Corpus, path: str) -> None:
    """Store a collection as `(doc_id, text)` rows.

    Every document of a merged collection has at least one row (an empty
    document a row with null or blank text), so the rows alone list it.
    """
    corpus.rows.write.mode("overwrite").parquet(path)


def current_documents(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """`(doc_id, last_change_id, n_tokens)` after every change; writes the merged document table."""
    corpus, last = merged_collection(spark, tables_dir)
    root = (output_root or session.job_dir(spark, "current_documents")).rstrip("/")
    write_documents(corpus, root + "/documents")
    return CH.document_table(corpus, last).select("doc_id", "last_change_id", "n_tokens")


def documents_as_of(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """`(doc_id, last_change_id, last_changed_at, n_tokens)` as they stood at `as_of`."""
    corpus, last = merged_collection(spark, tables_dir, as_of)
    return CH.document_table(corpus, last)


def incremental_rescore(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Scores of the merged collection.

    Keeps the merged document table (`documents`) and replaces the stored
    scores (`scores`) under `output_root`; the returned rows are read back
    from the stored scores.
    """
    root = (output_root or session.job_dir(spark, "incremental_rescore")).rstrip("/")
    corpus, _ = merged_collection(spark, tables_dir)
    write_documents(corpus, root + "/documents")
    stored = read_stored_documents(spark, root + "/documents")
    S.tfidf(stored).write.mode("overwrite").parquet(root + "/scores")
    return spark.read.parquet(root + "/scores")


def read_stored_documents(spark: SparkSession, path: str) -> Corpus:
    """A collection written by `write_documents`."""
    rows = spark.read.parquet(path)
    return Corpus(rows=rows, doc_ids=rows.select("doc_id").distinct())


def score_deltas_after_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """`(doc_id, word, old_tfidf, new_tfidf)` for every word of the touched documents.

    Both collections are scored in full, since the document count and every
    frequency may change; only rows of documents with a change are compared.
    """
    old = S.tfidf(read_chunk_corpus(spark, tables_dir))
    new_corpus, _ = merged_collection(spark, tables_dir)
    new = S.tfidf(new_corpus)
    touched = _changes(spark, tables_dir).select("doc_id").distinct()
    old_t = old.join(touched, "doc_id", "left_semi").select("doc_id", "word", F.col("tfidf").alias("old_tfidf"))
    new_t = new.join(touched, "doc_id", "left_semi").select("doc_id", "word", F.col("tfidf").alias("new_tfidf"))
    return old_t.join(new_t, ["doc_id", "word"], "full_outer").select("doc_id", "word", "old_tfidf", "new_tfidf")


def chunk_quarantine(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """`(chunk_id, doc_id, reason)` of chunks that add nothing to any document.

    Reasons, the first that applies: 'no_document' (null doc_id), 'no_text'
    (null text), 'no_tokens' (blank text), 'repeated' (another chunk of the
    same document and seq, nulls alike, has identical text and a smaller
    chunk_id). The earliest copy is found with an aggregate per (doc_id,
    seq, text), not a window, so a chunk copied many times is not gathered
    into one task's buffer. The flagged rows are written as a quarantine
    table; scoring still counts every row.
    """
    chunks = read_table(spark, tables_dir, "doc_chunks").select("chunk_id", "doc_id", "seq", "text")
    first = (
        chunks.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
        .groupBy("doc_id", "seq", "text")
        .agg(F.min("chunk_id").alias("_first"))
    )
    c, f = chunks.alias("c"), first.alias("f")
    joined = c.join(
        f,
        (F.col("c.doc_id") == F.col("f.doc_id")) & F.col("c.seq").eqNullSafe(F.col("f.seq")) & (F.col("c.text") == F.col("f.text")),
        "left",
    )
    reason = (
        F.when(F.col("c.doc_id").isNull(), "no_document")
        .when(F.col("c.text").isNull(), "no_text")
        .when(F.size(token_array(F.col("c.text"))) == 0, "no_tokens")
        .when(F.col("c.chunk_id") > F.col("f._first"), "repeated")
    )
    flagged = joined.select(F.col("c.chunk_id"), F.col("c.doc_id"), reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )
    root = (output_root or session.job_dir(spark, "chunk_quarantine")).rstrip("/")
    flagged.write.mode("overwrite").parquet(root + "/quarantine")
    return spark.read.parquet(root + "/quarantine")
