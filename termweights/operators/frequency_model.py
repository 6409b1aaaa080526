"""Stored document frequencies: learned once from a collection, then used to score new documents.

A model is a folder with two tables, `words` (word, doc_freq) and `size`
(num_docs). Scoring reads only these and the new documents, so its cost doesn't
depend on the texts of the collection, and a document's scores don't depend on
what else is scored with it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweights.corpus import Corpus
from termweights.functions import weights
from termweights.operators import counts as C


@dataclass(frozen=True)
class FrequencyModel:
    words: DataFrame
    """`(word, doc_freq)` of every word of the collection."""
    size: DataFrame
    """One-row `(num_docs)`, empty documents included."""


def store_model(corpus: Corpus, folder: str) -> FrequencyModel:
    """Count a collection's document frequencies and write them to `folder`, replacing a model there."""
    root = folder.rstrip("/")
    C.doc_frequencies(C.corpus_term_counts(corpus)).write.mode("overwrite").parquet(f"{root}/words")
    corpus.num_docs().write.mode("overwrite").parquet(f"{root}/size")
    return read_model(corpus.rows.sparkSession, root)


def read_model(spark: SparkSession, folder: str) -> FrequencyModel:
    """A model written by `store_model`."""
    root = folder.rstrip("/")
    return FrequencyModel(spark.read.parquet(f"{root}/words"), spark.read.parquet(f"{root}/size"))


def score_new(corpus: Corpus, model: FrequencyModel) -> DataFrame:
    """`(doc_id, word, word_count, doc_size, doc_freq, tfidf)` of documents that the model doesn't count.

    A word that the collection lacks has a doc_freq of 0 and no score, but
    still counts towards its document's size.
    """
    sized = C.with_doc_size(C.corpus_term_counts(corpus))
    joined = sized.join(model.words, "word", "left")
    score = weights.tfidf(num_docs=C.num_docs_column(model.size))
    return joined.select("doc_id", "word", "word_count", "doc_size", F.coalesce("doc_freq", F.lit(0)).cast("long").alias("doc_freq"), score.alias("tfidf"))
