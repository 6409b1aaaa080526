"""Clustering and classification of the chunk documents by their scores."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termweights import session
from termweights.operators import counts as C
from termweights.operators import learning as L
from termweights.operators import scoring as S
from termweights.sources.tables import read_chunk_corpus, read_table


def _vectors(spark: SparkSession, tables_dir: str, num_features: int) -> tuple[DataFrame, DataFrame]:
    corpus = read_chunk_corpus(spark, tables_dir)
    return L.feature_vectors(S.l2_normalize(S.tfidf(corpus)), corpus.doc_ids, num_features), corpus.doc_ids


def document_clusters(
    spark: SparkSession, tables_dir: str, k: int = 8, num_features: int = L.DEFAULT_FEATURES
) -> DataFrame:
    """`(doc_id, cluster)`: every document in one of k clusters of similar score vectors."""
    vectors, _ = _vectors(spark, tables_dir, num_features)
    return L.kmeans_clusters(vectors, k)


def topic_classifier(
    spark: SparkSession, tables_dir: str, holdout=None, num_features: int = L.DEFAULT_FEATURES
) -> DataFrame:
    """`(doc_id, topic)`: a predicted topic for every document.

    Trained on every `doc_topics` label of a document present in
    `doc_chunks`; `holdout` (a Column predicate over the labels) keeps some
    labels out of training so accuracy can be measured on them.
    """
    vectors, doc_ids = _vectors(spark, tables_dir, num_features)
    labels = read_table(spark, tables_dir, "doc_topics").select("doc_id", "topic").join(doc_ids, "doc_id", "left_semi")
    predict = L.train_topic_classifier(vectors, labels, holdout)
    return predict(vectors)


def off_topic_documents(spark: SparkSession, tables_dir: str, holdout: Column | None = None) -> DataFrame:
    """`(doc_id, on_topic)`: for every document, whether it has any of the known topics.

    Learned from `topic_checks`, whose null answers count as none, and from
    the topics that `doc_topics` gives: a document is judged by how much its
    words are those of the nearest topics, and those of documents without a
    topic. `holdout` (a predicate on doc_id) keeps labels of both tables out
    of training.
    """
    corpus = read_chunk_corpus(spark, tables_dir)
    given = read_table(spark, tables_dir, "doc_topics").where("topic is not null")
    checks = read_table(spark, tables_dir, "topic_checks").where("on_topic is not null")
    if holdout is not None:
        given, checks = given.where(~holdout), checks.where(~holdout)
    given = given.groupBy("doc_id").agg(F.max_by("topic", F.struct("labeled_at", "topic")).alias("topic"))
    checks = checks.groupBy("doc_id").agg(F.max_by("on_topic", F.struct("checked_at", "on_topic")).alias("on_topic"))
    without = checks.where(~F.col("on_topic")).select("doc_id", F.lit("").alias("topic"))
    labels = given.join(without, "doc_id", "left_anti").unionByName(without).join(corpus.doc_ids, "doc_id", "left_semi")

    affinities = L.topic_affinities(C.corpus_term_counts(corpus), session.stored(labels, "topic-labels"))
    topical = F.sort_array(F.collect_list(F.when(F.col("topic") != "", F.col("affinity"))), asc=False)
    by_doc = affinities.groupBy("doc_id").agg(topical.alias("topical"), F.max(F.when(F.col("topic") == "", F.col("affinity"))).alias("other"))
    values = F.array(*(F.coalesce(value, F.lit(0.0)) for value in (F.get("topical", F.lit(0)), F.get("topical", F.lit(1)), F.col("other"))))
    rows = session.stored(corpus.doc_ids.join(by_doc, "doc_id", "left").select("doc_id", values.alias("values")), "topic-affinities")
    return L.train_yes_or_no(rows, checks, "on_topic")(rows)


LATENT_FEATURES = 1 << 16


def latent_topics(
    spark: SparkSession, tables_dir: str, k: int = 10, num_features: int = LATENT_FEATURES, terms_per_dimension: int = 10
) -> DataFrame:
    """Latent semantic dimensions of the chunk documents, for topic browsing.

    The document-by-word matrix of unit-length scores (words hashed into
    `num_features` columns) is reduced to its k leading singular dimensions.
    Returns `(doc_id, coordinates, main_dimension, main_dimension_terms)`:
    every document's k coordinates, the dimension where its coordinate is
    largest in absolute value (null for a document without words), and the
    characteristic words of that dimension's end, positive or negative, on
    which the document lies.
    """
    corpus = read_chunk_corpus(spark, tables_dir)
    weights = S.l2_normalize(S.tfidf(corpus)).cache()
    hashed = L.hashed_weights(weights, num_features).cache()
    _, loadings = L.latent_dimensions(hashed, k, num_features)
    dims = loadings["dimension"].nunique()
    load_df = spark.createDataFrame(loadings)
    coords = L.project(hashed, load_df)
    zeros = F.array_repeat(F.lit(0.0), dims)
    per_doc = coords.groupBy("doc_id").agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct("dimension", "coordinate"))), lambda e: e["coordinate"]
        ).alias("coordinates"),
        F.max_by(F.struct("dimension", F.signum("coordinate").cast("int").alias("end")), F.abs("coordinate")).alias("_main"),
    )
    every_doc = corpus.doc_ids.join(per_doc, "doc_id", "left").select(
        "doc_id", F.coalesce("coordinates", zeros).alias("coordinates"), F.col("_main.dimension").alias("main_dimension"), F.col("_main.end").alias("_end")
    )
    terms = dimension_terms(spark, weights, loadings, num_features, terms_per_dimension)
    return every_doc.join(F.broadcast(terms), (every_doc["main_dimension"] == terms["dimension"]) & (every_doc["_end"] == terms["end"]), "left").select(
        "doc_id", "coordinates", "main_dimension", F.col("terms").alias("main_dimension_terms")
    )


def dimension_terms(spark: SparkSession, weights: DataFrame, loadings, num_features: int, n: int) -> DataFrame:
    """`(dimension, end, terms)`: the n words loading each end (1 or -1) of a latent dimension most.

    Only the n highest-loading columns of each end are candidates (a set
    bounded by 2 * k * n); among the words hashed into them, those in more
    documents come first.
    """
    ends = pd.concat([loadings.assign(end=1), loadings.assign(end=-1, loading=-loadings["loading"])])
    top = ends[ends["loading"] > 0].sort_values(["loading", "_slot"], ascending=[False, True]).groupby(["dimension", "end"]).head(n)
    candidates = F.broadcast(spark.createDataFrame(top))
    words = weights.groupBy("word").agg(F.count(F.lit(1)).alias("doc_freq"))
    words = words.withColumn("_slot", L.word_slot(num_features)).join(candidates, "_slot")
    order = Window.partitionBy("dimension", "end").orderBy(F.desc("loading"), F.desc("doc_freq"), "word")
    ranked = words.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= n)
    return ranked.groupBy("dimension", "end").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("_rank", "word"))), lambda e: e["word"]).alias("terms")
    )
