"""Learning on score vectors with Spark MLlib.

Documents become sparse feature vectors of their unit-length scores, the
words hashed into a fixed number of slots (`num_features`), so the feature
space, and with it every model's size, stays fixed however large the
vocabulary grows. Hashing, summing and packing happen in DataFrame
expressions.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from termweights import session

DEFAULT_FEATURES = 1 << 18


def _vectors(entries: DataFrame, num_features: int) -> DataFrame:
    """`(doc_id, features)` from `(doc_id, _e)`, the sorted (slot, weight) pairs of each document; null gives an all-zero vector.

    Spark has no function that makes a sparse vector, but reads one from the
    fields it is stored as. The rows therefore go through a scratch folder,
    from which every pass of a learner then reads them.
    """
    def part(name: str, kind: str) -> Column:
        return F.coalesce(F.col("_e")[name], F.array().cast(f"array<{kind}>")).alias({"_slot": "indices", "_w": "values"}[name])

    fields = F.struct(F.lit(0).cast("tinyint").alias("type"), F.lit(num_features).alias("size"), part("_slot", "int"), part("_w", "double"))
    rows = entries.select("doc_id", fields.alias("features"))
    folder = session.scratch_dir(entries.sparkSession, "vectors")
    rows.write.parquet(folder)
    return entries.sparkSession.read.schema(StructType([rows.schema["doc_id"], StructField("features", VectorUDT())])).parquet(folder)


def word_slot(num_features: int, word_col: str = "word") -> Column:
    """The feature slot a word is hashed into."""
    return F.pmod(F.xxhash64(word_col), F.lit(num_features)).cast("int")


def hashed_weights(weights: DataFrame, num_features: int = DEFAULT_FEATURES, weight_col: str = "weight") -> DataFrame:
    """`(doc_id, _slot, _w)`: each document's weights summed per feature slot."""
    return weights.groupBy("doc_id", word_slot(num_features).alias("_slot")).agg(F.sum(weight_col).alias("_w"))


def _entries(hashed: DataFrame) -> DataFrame:
    return hashed.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("_slot", "_w"))).alias("_e"))


def feature_vectors(weights: DataFrame, doc_ids: DataFrame, num_features: int = DEFAULT_FEATURES, weight_col: str = "weight") -> DataFrame:
    """`(doc_id, features)` of all `doc_ids`: their weights hashed into `num_features` slots, all zero without any.

    A vector has at most `num_features` entries, however long its document.
    """
    return _vectors(doc_ids.join(_entries(hashed_weights(weights, num_features, weight_col)), "doc_id", "left"), num_features)


def kmeans_clusters(vectors: DataFrame, k: int, seed: int = 42, max_iter: int = 30) -> DataFrame:
    """`(doc_id, cluster)`: k-means over unit-length vectors (close to spherical k-means)."""
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster").fit(vectors)
    return model.transform(vectors).select("doc_id", F.col("cluster").cast("int"))


def train_topic_classifier(vectors: DataFrame, labels: DataFrame, holdout: Column | None = None):
    """Fit a multinomial naive Bayes model from `(doc_id, topic)` labels.

    Labels matching `holdout` are not used for training. Returns a function
    from vectors to `(doc_id, topic)` predictions.
    """
    train_labels = labels if holdout is None else labels.where(~holdout)
    train = vectors.join(train_labels, "doc_id")
    indexer = StringIndexer(inputCol="topic", outputCol="label").fit(train)
    model = NaiveBayes(modelType="multinomial", smoothing=0.1, featuresCol="features", labelCol="label").fit(
        indexer.transform(train)
    )
    to_topic = IndexToString(inputCol="prediction", outputCol="topic", labels=indexer.labels)

    def predict(df: DataFrame) -> DataFrame:
        return to_topic.transform(model.transform(df)).select("doc_id", "topic")

    return predict


def topic_affinities(counts: DataFrame, labels: DataFrame, prior: float = 5.0) -> DataFrame:
    """`(doc_id, topic, affinity)`: how much the words of a document are those of each topic, above 0 only.

    Takes term counts `(doc_id, word, word_count)` and one label `(doc_id,
    topic)` for some of the documents. A word speaks for a topic by the
    logarithm of how much more often the topic's documents have it than all
    documents, as if `prior` more documents of the topic had it as often as
    all; a document's affinity is the mean over its tokens. Words are compared
    without case and outer punctuation. A labelled document is left out of
    what its own words are judged by, so it looks like one without a label.
    """
    plain = F.regexp_replace(F.lower("word"), r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", "")
    words = counts.groupBy("doc_id", plain.alias("word")).agg(F.sum("word_count").alias("n"))
    words = session.stored(words, "plain-words")
    sizes = words.groupBy("doc_id").agg(F.sum("n").alias("size"))
    num_docs = sizes.agg(F.count(F.lit(1)).alias("n")).scalar()
    shares = words.groupBy("word").agg((F.count(F.lit(1)) / num_docs).alias("share"))
    topics = F.broadcast(labels.groupBy("topic").agg(F.count(F.lit(1)).alias("topic_docs")))
    having = words.join(labels, "doc_id").groupBy("word", "topic").agg(F.count(F.lit(1)).alias("having")).join(topics, "topic")
    per_word = having.groupBy("word").agg(F.collect_list(F.struct("topic", "having", "topic_docs")).alias("in_topics")).join(shares, "word")

    own = labels.select("doc_id", F.col("topic").alias("own_topic"))
    met = words.join(per_word, "word").join(own, "doc_id", "left").select("doc_id", "n", "share", "own_topic", F.inline("in_topics"))
    itself = F.when(F.col("topic") == F.col("own_topic"), 1).otherwise(0)
    rate = (F.col("having") - itself + prior * F.col("share")) / (F.col("topic_docs") - itself + prior)
    gain = F.col("n") * F.greatest(F.log(rate / F.col("share")), F.lit(0.0))
    summed = met.groupBy("doc_id", "topic").agg(F.sum(gain).alias("gain")).join(sizes, "doc_id")
    return summed.select("doc_id", "topic", (F.col("gain") / F.col("size")).alias("affinity"))


def train_yes_or_no(rows: DataFrame, labels: DataFrame, label_col: str):
    """Fit a logistic regression from `rows (doc_id, values array<double>)` and `(doc_id, <label_col> boolean)`.

    Both answers weigh the same, however rare one is. Returns a function from
    such rows to `(doc_id, <label_col>)` predictions.
    """
    train = rows.join(labels, "doc_id").select(array_to_vector("values").alias("features"), F.col(label_col).cast("double").alias("label"))
    share = train.agg(F.avg("label")).first()[0]
    if share in (None, 0.0, 1.0):
        raise ValueError("labels must hold both answers")
    weight = F.when(F.col("label") == 1, 0.5 / share).otherwise(0.5 / (1 - share))
    model = LogisticRegression(regParam=1e-3, weightCol="weight").fit(train.withColumn("weight", weight))

    def predict(rows: DataFrame) -> DataFrame:
        found = model.transform(rows.select("doc_id", array_to_vector("values").alias("features")))
        return found.select("doc_id", (F.col("prediction") == 1).alias(label_col))

    return predict


def latent_dimensions(
    hashed: DataFrame, k: int, num_features: int, r_cond: float = 1e-9
) -> tuple[np.ndarray, pd.DataFrame]:
    """The k leading singular values and right singular vectors of the document matrix.

    The matrix has a row per document and a column per feature slot, given
    as `(doc_id, _slot, _w)` rows. MLlib's distributed `RowMatrix.computeSVD`
    finds them by ARPACK's Lanczos iteration on the Gram operator: every step
    is one tree aggregation over the document rows, and only vectors of
    length `num_features` reach the driver, a size set by the parameters
    rather than the data. Dimensions whose singular value falls below
    `r_cond` times the largest are left out, so fewer than k may come back.
    Each singular vector's sign is fixed so its largest entry is positive.
    Returns the singular values and a frame `(_slot, dimension, loading)` of
    the vectors' entries for every slot that a document uses.
    """
    rows = MLUtils.convertVectorColumnsFromML(_vectors(_entries(hashed), num_features).select("features"))
    # Kept in memory for the many steps of the iteration; what an executor loses is read again from the scratch folder.
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        svd = RowMatrix(rows, numCols=num_features).computeSVD(k, computeU=False, rCond=r_cond)
        singular = svd.s.toArray()
        v = svd.V.toArray().copy()
    finally:
        rows.unpersist()
    for j in range(v.shape[1]):
        if v[np.argmax(np.abs(v[:, j])), j] < 0:
            v[:, j] = -v[:, j]
    used = np.array(sorted(row["_slot"] for row in hashed.select("_slot").distinct().collect()), np.int64)
    slot_idx, dim_idx = np.repeat(used, v.shape[1]), np.tile(np.arange(v.shape[1]), len(used))
    loadings = pd.DataFrame(
        {"_slot": slot_idx.astype("int32"), "dimension": dim_idx.astype("int32"), "loading": v[slot_idx, dim_idx]}
    )
    return singular, loadings


def project(hashed: DataFrame, loadings: DataFrame) -> DataFrame:
    """`(doc_id, dimension, coordinate)`: documents' hashed weights times the singular vectors.

    `loadings` holds at most `num_features * k` rows, a bound set by the
    parameters rather than the data, so it is broadcast to the score rows.
    """
    joined = hashed.join(F.broadcast(loadings), "_slot")
    return joined.groupBy("doc_id", "dimension").agg(F.sum(F.col("_w") * F.col("loading")).alias("coordinate"))
