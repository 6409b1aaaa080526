"""Readers for the Parquet tables the jobs start from.

Each reader selects only the columns the jobs use, so the Parquet scan
prunes the rest; filters applied later are pushed into the scan by Catalyst.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweights.corpus import Corpus, corpus_from_rows, corpus_one_row_per_doc


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read `<tables_dir>/<name>.parquet`."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def chunk_corpus(chunks: DataFrame) -> Corpus:
    """Documents stored as chunk rows `(doc_id, text, ...)`, several rows per document.

    Rows with a null doc_id belong to no document; every other row counts,
    repeated rows included.
    """
    return corpus_from_rows(chunks.select("doc_id", "text"))


def read_chunk_corpus(spark: SparkSession, tables_dir: str) -> Corpus:
    """The `doc_chunks` table as a corpus."""
    return chunk_corpus(read_table(spark, tables_dir, "doc_chunks"))


def read_document_corpus(spark: SparkSession, tables_dir: str) -> Corpus:
    """The `documents` table as a corpus, one document per row."""
    return corpus_one_row_per_doc(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def normalized_op(op_col: str = "op"):
    """A change operation compared after trimming spaces, ignoring case."""
    return F.lower(F.trim(F.col(op_col)))
