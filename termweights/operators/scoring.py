"""Scoring operators: term frequency, inverse document frequency and TF-IDF.

The score table is a sparse document-by-word matrix in coordinate form: one
row per (document, word) that occurs. Scores are never routed through the
per-document or per-word lists of `termweights.operators.index`; the flat
rows carry the same information without building one large row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termweights.corpus import Corpus
from termweights.functions import weights
from termweights.operators import counts as C
from termweights.session import ensure_checkpoint_dir


def with_tf(df: DataFrame) -> DataFrame:
    """Add `tf = word_count / doc_size`."""
    return df.withColumn("tf", weights.term_frequency())


def with_idf(df: DataFrame, ratio: str = "float") -> DataFrame:
    """Add `idf = ln(num_docs / doc_freq)`; the ratio is rounded to float32 by default."""
    return df.withColumn("idf", weights.inverse_doc_frequency(ratio=ratio))


def score(sized: DataFrame, num_docs: DataFrame | int, strategy: str = "join", ratio: str = "float", counts: DataFrame | None = None) -> DataFrame:
    """Score term rows that carry `word_count` and `doc_size`.

    `num_docs` must be given: stored stage tables do not record documents
    without tokens, so it cannot be derived from the rows. `counts` may name
    the plain term counts that `sized` was made from; document frequencies
    then come from those, which spares repeating the join behind `sized`.
    Returns `(doc_id, word, word_count, doc_size, doc_freq, tfidf)`.
    """
    if counts is not None and strategy == "join":
        df = sized.join(C.doc_frequencies(counts), "word")
    else:
        df = C.with_doc_freq(sized, strategy)
    return df.select(
        "doc_id",
        "word",
        "word_count",
        "doc_size",
        "doc_freq",
        weights.tfidf(num_docs=C.num_docs_column(num_docs), ratio=ratio).alias("tfidf"),
    )


def score_counts(counts: DataFrame, num_docs: DataFrame | int, strategy: str = "join", ratio: str = "float") -> DataFrame:
    """Score term-count rows `(doc_id, word, word_count)`."""
    return score(C.with_doc_size(counts, strategy), num_docs, strategy, ratio, counts)


def tfidf(corpus: Corpus, num_docs: DataFrame | int | None = None, strategy: str = "join", ratio: str = "float") -> DataFrame:
    """Score every word of every document of a corpus.

    `num_docs` defaults to the corpus' own document count, empty documents
    included; pass an integer to score against another denominator.

    When each document is one row with a unique id, the rows are first
    hash-partitioned by document: tokenizing then runs in parallel however
    the input files are laid out, and both the term counts and the document
    sizes are computed inside those partitions with no further exchange (a
    single row bounds each document, so no partition is skewed). Documents
    made of many rows are not partitioned by id, since one document may hold
    a large share of all rows; their counts are shuffled by (document, word).
    """
    n = corpus.num_docs() if num_docs is None else num_docs
    if corpus.one_row_per_doc:
        parts = int(corpus.rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        counts = C.term_counts(C.tokenize(corpus.rows.repartition(parts, "doc_id")))
        return score(C.with_doc_size(counts, "window"), n, strategy, ratio)
    return score_counts(C.corpus_term_counts(corpus), n, strategy, ratio)


def doc_key(doc_id_col: str = "doc_id", word_col: str = "word"):
    """The stored score key 'document@word', the document id written in decimal."""
    return F.concat(F.col(doc_id_col).cast("string"), F.lit("@"), F.col(word_col))


def order_scores(scores: DataFrame) -> DataFrame:
    """Rank scores by the UTF-8 bytes of 'document@word' (so '10@a' precedes '1@a').

    Spark compares strings by their UTF-8 bytes, so a range-partitioned sort
    on the key gives the order; `rank` comes from the sorted position,
    computed per range partition and offset by the partitions before it, with
    no single-task window.
    """
    keyed = scores.select(doc_key().alias("doc_key"), "doc_id", "word", "tfidf")
    return with_sorted_position(keyed, "doc_key", "rank").select("rank", "doc_key", "doc_id", "word", "tfidf")


def with_sorted_position(df: DataFrame, sort_col: str, position_col: str, partitions: int | None = None) -> DataFrame:
    """Add a 1-based position in ascending `sort_col` order; keys must be unique.

    The rows are range-partitioned (the session's shuffle partitions unless
    given) and sorted within each partition; each row is tagged with its
    partition and its place there (the lower 33 bits of
    `monotonically_increasing_id`). The tagged rows are checkpointed to the
    shared checkpoint folder: range boundaries are sampled from data whose
    arrival order can vary between runs, so without it the count of each
    partition and the rows themselves could come from different partitionings.
    A row's position is then its place plus the rows of all earlier
    partitions; only one count per partition is gathered, and no window runs
    over all rows. This runs one job when called.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        df.repartitionByRange(n, sort_col)
        .sortWithinPartitions(sort_col)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    place = F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(position_col, (place + F.col("_offset") + 1).cast("long"))
        .drop("_pid", "_mid", "_offset")
    )


def l2_normalize(scores: DataFrame) -> DataFrame:
    """`(doc_id, word, weight)`: each document's scores scaled to unit length.

    A document whose scores are all zero keeps weights of 0.0.
    """
    norms = scores.groupBy("doc_id").agg(F.sqrt(F.sum(F.col("tfidf") * F.col("tfidf"))).alias("_norm"))
    return scores.join(norms, "doc_id").select(
        "doc_id",
        "word",
        F.when(F.col("_norm") > 0, F.col("tfidf") / F.col("_norm")).otherwise(F.lit(0.0)).alias("weight"),
    )


def prune(scores: DataFrame, num_docs: DataFrame | int, min_df: int = 2, max_df_share: float = 0.5) -> DataFrame:
    """Keep scores of words with `min_df <= doc_freq <= max_df_share * num_docs`.

    Scores are not recomputed after pruning.
    """
    n = C.num_docs_column(num_docs)
    return scores.where((F.col("doc_freq") >= min_df) & (F.col("doc_freq") <= F.lit(max_df_share) * n))
