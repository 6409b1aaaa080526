"""Approximate summaries of the chunk collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweights.operators import counts as C
from termweights.plans.table_jobs import term_counts
from termweights.sources.tables import read_chunk_corpus

QUANTILES = (0.5, 0.9, 0.99, 0.999)


def approx_doc_frequencies(spark: SparkSession, tables_dir: str, log2_registers: int = 18) -> DataFrame:
    """`(word, doc_freq_estimate)` for every word.

    Each word has a mergeable sketch of its documents, so occurrences are
    never grouped by document first. Sketches of rare words hold a few hashes
    and are all but exact. Those of common words have a bounded size and a
    relative standard error of about 1 / sqrt(2^`log2_registers`), 0.2%.
    """
    tokens = C.tokenize(read_chunk_corpus(spark, tables_dir).rows)
    sketch = F.hll_sketch_agg("doc_id", log2_registers)
    return tokens.groupBy("word").agg(F.greatest(F.hll_sketch_estimate(sketch), F.lit(1)).cast("long").alias("doc_freq_estimate"))


def approx_doc_size_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """`(p, doc_size)` for p = 0.5, 0.9, 0.99, 0.999 over documents with tokens.

    `percentile_approx` merges Greenwald-Khanna summaries across tasks; its
    rank error is at most 1/accuracy of the documents, and each answer is a
    size some document has.
    """
    sizes = C.doc_sizes(term_counts(spark, tables_dir))
    qs = sizes.agg(F.percentile_approx("doc_size", list(QUANTILES), accuracy).alias("_q"))
    return qs.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(p) for p in QUANTILES]).alias("p"), F.col("_q").alias("doc_size"))).alias("_r")
    ).select(F.col("_r.p").cast("double").alias("p"), F.col("_r.doc_size").cast("long").alias("doc_size"))
