"""Similarity jobs against brute force, and the learning jobs by held-out accuracy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from termweights.operators import learning as L
from termweights.operators import scoring as S
from termweights.operators.components import connected_components
from termweights.plans import learning_jobs
from termweights.sources.tables import read_chunk_corpus, read_table


def _pairs(rows):
    return {(a, b): c for a, b, c in rows}


def test_connected_components_on_a_chain(spark):
    edges = spark.createDataFrame([(5, 4), (4, 3), (3, 2), (2, 1), (10, 11)], "src long, dst long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 10: 10, 11: 10}


def test_topic_classifier_held_out_accuracy(spark, sf001):
    held_out = F.col("doc_id") % 5 == 0
    pred = learning_jobs.topic_classifier(spark, sf001, holdout=held_out)
    labels = spark.read.parquet(sf001 + "/doc_topics.parquet").select("doc_id", F.col("topic").alias("truth"))
    held = pred.join(labels, "doc_id").where(held_out)
    n = held.count()
    assert n > 0 and held.where("topic = truth").count() >= 0.7 * n
    topics = {r.topic for r in labels.select(F.col("truth").alias("topic")).distinct().collect()}
    assert {r.topic for r in pred.select("topic").distinct().collect()} <= topics


def test_document_clusters_cover_every_document(spark, sf001):
    clusters = learning_jobs.document_clusters(spark, sf001, k=4)
    docs = spark.read.parquet(sf001 + "/doc_chunks.parquet").where("doc_id IS NOT NULL").select("doc_id").distinct()
    assert clusters.count() == docs.count()
    assert clusters.select("doc_id").distinct().count() == docs.count()
    assert {r.cluster for r in clusters.select("cluster").distinct().collect()} <= set(range(4))


def test_latent_dimensions_match_dense_svd(spark, sf0001):
    k, n = 4, 1 << 12
    weights = S.l2_normalize(S.tfidf(read_chunk_corpus(spark, sf0001)))
    hashed = L.hashed_weights(weights, n)
    singular, loadings = L.latent_dimensions(hashed, k, n)
    rows = hashed.collect()
    docs = sorted({r.doc_id for r in rows})
    index = {d: i for i, d in enumerate(docs)}
    dense = np.zeros((len(docs), n))
    for r in rows:
        dense[index[r.doc_id], r._slot] = r._w
    u, s, _ = np.linalg.svd(dense, full_matrices=False)
    assert np.allclose(singular, s[:k], rtol=1e-6, atol=1e-9)
    coords = {(r.doc_id, r.dimension): r.coordinate for r in L.project(hashed, spark.createDataFrame(loadings)).collect()}
    for j in range(k):
        got = np.array([coords.get((d, j), 0.0) for d in docs])
        want = u[:, j] * s[j]
        assert np.allclose(np.abs(got), np.abs(want), atol=1e-6)


def test_latent_topics_cover_every_document(spark, sf0001):
    got = learning_jobs.latent_topics(spark, sf0001, k=3, num_features=1 << 12, terms_per_dimension=5)
    docs = spark.read.parquet(sf0001 + "/doc_chunks.parquet").where("doc_id IS NOT NULL").select("doc_id").distinct()
    rows = got.collect()
    assert len(rows) == docs.count() == len({r.doc_id for r in rows})
    assert all(len(r.coordinates) == 3 for r in rows)
    with_words = [r for r in rows if r.main_dimension is not None]
    assert with_words and all(0 < len(r.main_dimension_terms) <= 5 for r in with_words)
    for r in with_words:
        assert abs(r.coordinates[r.main_dimension]) == max(abs(c) for c in r.coordinates)


def _random_scores(spark, seed: int, docs: int = 80, vocab: int = 40):
    """Random sparse score rows with skewed word frequencies (a few words in most documents)."""
    rng = np.random.default_rng(seed)
    share = np.linspace(0.9, 0.03, vocab)
    rows = []
    for d in range(docs):
        for w in range(vocab):
            if rng.random() < share[w]:
                rows.append((d, f"w{w}", float(rng.exponential())))
    scores = spark.createDataFrame(rows, "doc_id long, word string, tfidf double")
    df = scores.groupBy("word").agg(F.count(F.lit(1)).alias("doc_freq"))
    return scores.join(df, "word"), rows


def _brute_cosines(rows):
    by_doc = {}
    for d, w, x in rows:
        by_doc.setdefault(d, {})[w] = x
    unit = {}
    for d, v in by_doc.items():
        n = float(np.sqrt(sum(x * x for x in v.values())))
        if n > 0:
            unit[d] = {w: x / n for w, x in v.items()}
    out = {}
    for a in unit:
        for b in unit:
            if a < b:
                out[(a, b)] = sum(x * unit[b].get(w, 0.0) for w, x in unit[a].items())
    return out


def test_each_end_of_a_dimension_has_its_own_words(spark):
    import pandas as pd

    from termweights.plans.learning_jobs import dimension_terms

    weights = spark.createDataFrame([(1, "alpha", 1.0), (2, "beta", 1.0)], "doc_id long, word string, weight double")
    slot = {row.word: row.slot for row in weights.select("word", L.word_slot(4096).alias("slot")).collect()}
    loadings = pd.DataFrame({"_slot": [slot["alpha"], slot["beta"]], "dimension": [0, 0], "loading": [0.9, -0.8]})
    rows = dimension_terms(spark, weights, loadings, 4096, 5).collect()
    assert {row.end: row.terms for row in rows} == {1: ["alpha"], -1: ["beta"]}


def test_off_topic_documents_on_held_out_checks(spark, sf001):
    found = learning_jobs.off_topic_documents(spark, sf001, holdout=F.col("doc_id") % 5 == 0)
    assert found.count() == read_chunk_corpus(spark, sf001).doc_ids.count() and not found.where("on_topic is null").count()
    checks = read_table(spark, sf001, "topic_checks").where("doc_id % 5 = 0 and on_topic is not null").select("doc_id", F.col("on_topic").alias("truth"))
    right = checks.join(found, "doc_id").groupBy("truth").agg(F.avg((F.col("truth") == F.col("on_topic")).cast("int")).alias("share")).collect()
    assert len(right) == 2 and sum(row.share for row in right) / 2 >= 0.75


def test_a_label_does_not_judge_its_own_document(spark):
    counts = [(1, "Sail,", 1), (1, "only", 1), (2, "sail", 2), (3, "law", 1), (4, "sail", 1), (4, "law", 1), (5, "-", 1)]
    counts = spark.createDataFrame(counts, "doc_id long, word string, word_count long")
    labels = spark.createDataFrame([(1, "sailing"), (2, "sailing"), (3, "courts")], "doc_id long, topic string")
    found = {(row.doc_id, row.topic): row.affinity for row in L.topic_affinities(counts, labels, prior=0.5).collect()}
    # Document 3 alone has told of courts, and document 1 alone has "only".
    assert found[3, "courts"] == 0 and found[4, "courts"] > 0 and found[4, "sailing"] > 0
    assert found[2, "sailing"] == pytest.approx(2 * found[1, "sailing"])
