"""Prepare documents for training: reject poor ones, drop shared lines and near-duplicates, mix domains, encode.

Each stage takes the documents that the one before kept, written as Parquet.
All but the last return the columns of the input documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweights import session
from termweights.llm import bpe_automaton, document_jobs, line_dedup, mixing, quality_rules, simhash
from termweights.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the fixed and the learned quality rules."""
    rules = quality_rules.fit_rules(docs, read_table(spark, tables_dir, "labels"))
    return quality_rules.judge_documents(docs, rules).where("kept").select(docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that ten or more of them share."""
    out = line_dedup.drop_common_lines(docs, min_documents=10)
    return out.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose fingerprints are linked by three or fewer bits."""
    return simhash.keep_one_each(docs, words_per_shingle=3, max_bits=3)


def mix_domains(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents drawn so that each domain has its target share of the tokens."""
    mixed = mixing.mix(docs, document_jobs.labelled_domains(spark, tables_dir), document_jobs.DOMAIN_TARGETS, whole="clean")
    return mixing.draw(mixed).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with the ids of their tokens."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    # Workers still hold memory from the stages before, so they remember fewer words.
    return bpe_automaton.encode_documents(docs, tokenizer_file, remembered=150_000)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_shared_lines),
    ("near-duplicates", drop_near_duplicates),
    ("domain mixing", mix_domains),
    ("token encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the stages to the documents table; each result is written to the shared folder before the next starts."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        folder = session.scratch_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
