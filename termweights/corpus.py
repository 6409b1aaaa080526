"""The corpus: the documents to score, as two DataFrames.

`rows` holds the text, one or more rows per document (the lines of a file,
the chunks of a stored document); a token never spans two rows. `doc_ids`
lists every document once, including documents without any token, because
empty documents still count toward the number of documents.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Corpus:
    rows: DataFrame
    """`(doc_id, text)`; several rows may share a doc_id; text may be null."""
    doc_ids: DataFrame
    """`(doc_id)`, one row per document, empty documents included."""
    one_row_per_doc: bool = False
    """True when every document is a single row with a unique id."""

    def num_docs(self) -> DataFrame:
        """One-row `(num_docs BIGINT)`: the scores' denominator."""
        return self.doc_ids.agg(F.count(F.lit(1)).alias("num_docs"))


def corpus_from_rows(rows: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Corpus:
    """Corpus of a table whose rows sharing an id form one document.

    Rows with a null id are dropped and not counted; null text is an empty
    document. The document list comes from a distinct on the id column alone,
    so the scan for it reads no text.
    """
    rows = rows.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")
    )
    return Corpus(rows=rows, doc_ids=rows.select("doc_id").distinct())


def corpus_one_row_per_doc(rows: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Corpus:
    """Corpus of a table with one row per document and unique ids."""
    rows = rows.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return Corpus(rows=rows, doc_ids=rows.select("doc_id"), one_row_per_doc=True)
