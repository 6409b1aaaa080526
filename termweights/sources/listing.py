"""A directory given as its listing and the lines read from its files.

`corpus_entries` lists the entries of one input directory; `corpus_lines`
holds the decoded lines of its files, possibly delivered twice (same
line_id) and in any order. A document is a top-level file whose name does
not start with '.' or '_': hidden files, marker files such as `_SUCCESS`,
subdirectories and the files inside them are not documents, following the
file-listing rules of Hadoop and Spark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termweights.corpus import Corpus
from termweights.functions.tokens import drop_leading_bom
from termweights.sources.tables import read_table


def is_document(path: Column | str = "path", kind: Column | str = "kind") -> Column:
    """True for a listing entry that is a document."""
    path = F.col(path) if isinstance(path, str) else path
    kind = F.col(kind) if isinstance(kind, str) else kind
    return (kind == "file") & ~path.contains("/") & ~path.startswith(".") & ~path.startswith("_")


def exclusion_reason(path: Column | str = "path", kind: Column | str = "kind") -> Column:
    """Why an entry is not a document, or null for a document."""
    path = F.col(path) if isinstance(path, str) else path
    kind = F.col(kind) if isinstance(kind, str) else kind
    return (
        F.when(kind == "dir", "directory")
        .when(path.contains("/"), "nested")
        .when(path.startswith("."), "hidden")
        .when(path.startswith("_"), "marker")
    )


def document_ids(entries: DataFrame) -> DataFrame:
    """`(doc_id)`: the paths of the listing's documents, empty files included."""
    return entries.where(is_document()).select(F.col("path").alias("doc_id"))


def unique_lines(lines: DataFrame) -> DataFrame:
    """One row per line_id: redelivered lines are identical copies.

    Comparing whole rows lets Spark see that plans over the same lines are
    equal, so they share one shuffle of the tokens.
    """
    return lines.distinct()


def document_lines(entries: DataFrame, lines: DataFrame) -> DataFrame:
    """`(doc_id, line_id, byte_offset, line, read_at)` of the documents' lines.

    Each line appears once; a leading U+FEFF is removed from a file's first
    line (byte_offset 0). Lines of entries that are not documents are left out.
    """
    docs = document_ids(entries)
    kept = unique_lines(lines).join(docs, F.col("file_name") == F.col("doc_id"), "left_semi")
    return kept.select(
        F.col("file_name").alias("doc_id"),
        "line_id",
        "byte_offset",
        drop_leading_bom("line", F.col("byte_offset") == 0).alias("line"),
        "read_at",
    )


def listing_corpus(entries: DataFrame, lines: DataFrame) -> Corpus:
    """The listing's documents as a corpus, one text row per line."""
    rows = document_lines(entries, lines).select("doc_id", F.col("line").alias("text"))
    return Corpus(rows=rows, doc_ids=document_ids(entries))


def read_listing(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The `corpus_entries` and `corpus_lines` tables."""
    entries = read_table(spark, tables_dir, "corpus_entries").select("entry_id", "path", "kind", "n_bytes")
    lines = read_table(spark, tables_dir, "corpus_lines").select("line_id", "file_name", "byte_offset", "line", "read_at")
    return entries, lines


def read_listing_corpus(spark: SparkSession, tables_dir: str) -> Corpus:
    """The directory described by the listing tables, as a corpus."""
    return listing_corpus(*read_listing(spark, tables_dir))
