"""Jobs over the tables of documents, labels, pages and vectors; each takes `(spark, tables_dir)`."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termweights.llm import bpe_automaton, language_model, line_dedup, mixing, quality_rules, secret_scan, sharding, simhash, source_divergence, vector_search
from termweights.sources.tables import read_table

#: Shares of the training tokens that documents of each kind should have.
DOMAIN_TARGETS = {"clean": 0.98, "poor": 0.01, "toxic": 0.01}


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents").select("doc_id", "text")


def _sha256(text: str) -> Column:
    return F.sha2(F.col(text), 256)


def labelled_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """`(doc_id, domain)` from the labels: toxic, else poor, else clean."""
    kind = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(F.col("quality") == 1, "clean")
    return read_table(spark, tables_dir, "labels").select("doc_id", kind.alias("domain"))


def drop_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its lines, how many of them ten or more documents share, and a digest of the text without those."""
    out = line_dedup.drop_common_lines(_documents(spark, tables_dir), min_documents=10)
    return out.select("doc_id", "n_lines", "n_dropped", _sha256("text").alias("kept_sha256"))


def language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its log10 probability under a language model and under word shares; a seventh is held out by its id."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return language_model.score_documents(_documents(spark, tables_dir), held_out)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the secrets of each base kind, a digest of their places, and the places of all kinds."""
    found = secret_scan.find_secrets(_documents(spark, tables_dir))
    kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    counts = (F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in kinds)
    base = secret_scan.written(F.filter("spans", lambda span: span["kind"].isin(kinds)))
    return found.select("doc_id", *counts, F.sha2(base, 256).alias("base_sha256"), secret_scan.written(F.col("spans")).alias("spans"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten vectors nearest to every vector whose id is divisible by 100."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return vector_search.nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its fingerprint over three-word shingles and the smallest document linked by three or fewer bits."""
    out = simhash.near_duplicates(_documents(spark, tables_dir), words_per_shingle=3, max_bits=3)
    return out.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def domain_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the probability of each domain and how often it is expected in a mixture with DOMAIN_TARGETS."""
    out = mixing.mix(_documents(spark, tables_dir), labelled_domains(spark, tables_dir), DOMAIN_TARGETS, whole="clean")
    return out.select("doc_id", "n_tokens", "domains", "rate")


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Per document, the number of its tokens, and digests of their ids and of the text decoded from them."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = bpe_automaton.encode_documents(_documents(spark, tables_dir), tokenizer_file)
    out = bpe_automaton.decode_documents(encoded.select("doc_id", "ids", "n_tokens"), tokenizer_file)
    return out.select("doc_id", "n_tokens", _sha256("ids").alias("ids_sha256"), _sha256("text").alias("decoded_sha256"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, text statistics, whether it fails the fixed rules, and the verdict of the learned ones."""
    docs = _documents(spark, tables_dir)
    rules = quality_rules.fit_rules(docs, read_table(spark, tables_dir, "labels"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return quality_rules.judge_documents(docs, rules).select("doc_id", *(F.col(f"statistics.{name}") for name in counts), "base_failed", "kept")


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its shard of eight and its slot there, in a shuffled order that the ids fix; with the text's size and checksum."""
    text = F.coalesce("text", F.lit(""))
    size = (F.octet_length(text) + 1).cast("long")
    docs = _documents(spark, tables_dir).select("doc_id", size.alias("size"), F.crc32(text).alias("text_crc32"))
    dealt = sharding.deal_to_shards(docs, keys=["doc_id", "text_crc32", "size"], shards=8)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def source_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the wording of each source differs from every other one of its language, and its 200 most particular terms."""
    return source_divergence.compare_sources(read_table(spark, tables_dir, "documents").select("lang", "source", "text"))
