"""An inverted index in small blocks that carry their highest score, and searches that skip blocks.

A word's documents are cut into blocks of equal length in the order of their
ids, so even a word found in every document makes no large row. A search first
opens the best blocks of its words, which gives a score that the k-th best
document reaches at least. Then it opens only blocks whose documents can reach
that score with the help of its other words (Ding and Suel, 2011).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweights.functions import weights
from termweights.operators import counts as C
from termweights.operators.matching import best_documents
from termweights.operators.ranking import top_k
from termweights.operators.scoring import with_sorted_position

BLOCK = 128


def build_blocks(scores: DataFrame, num_docs: DataFrame | int, size: int = BLOCK) -> DataFrame:
    """`(word, block, first_doc_id, doc_gaps, word_counts, doc_sizes, max_tfidf, idf)` of the score rows of a collection.

    Blocks are numbered from 0; only a word's last one may hold fewer than
    `size` documents. Ids are stored as gaps, starting with 0.
    """
    keyed = scores.select(F.struct("word", "doc_id").alias("_key"), "word_count", "doc_size", "doc_freq", "tfidf")
    placed = with_sorted_position(keyed, "_key", "_place").select("_key.*", "word_count", "doc_size", "doc_freq", "tfidf", "_place")
    starts = placed.groupBy("word").agg(F.min("_place").alias("_start"))
    block = F.floor((F.col("_place") - F.col("_start")) / size).cast("int")
    lists = placed.join(starts, "word").groupBy("word", block.alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("doc_id", "word_count", "doc_size"))).alias("_list"),
        F.max("tfidf").alias("max_tfidf"),
        F.first("doc_freq").alias("doc_freq"),
    )
    ids = F.col("_list.doc_id")
    before = F.slice(F.array_prepend(ids, ids[0]), 1, F.size(ids))
    return lists.select(
        "word", "block", ids[0].alias("first_doc_id"), F.zip_with(ids, before, lambda own, last: own - last).alias("doc_gaps"),
        F.col("_list.word_count").alias("word_counts"), F.col("_list.doc_size").alias("doc_sizes"), "max_tfidf",
        weights.inverse_doc_frequency(C.num_docs_column(num_docs)).alias("idf"),
    )


def read_postings(blocks: DataFrame, *keep: str) -> DataFrame:
    """`(doc_id, weight)` of every document in the blocks, with the columns `keep` of its block."""
    ids = F.aggregate(
        "doc_gaps", F.array().cast("array<bigint>"), lambda made, gap: F.array_append(made, F.coalesce(F.try_element_at(made, F.lit(-1)), F.col("first_doc_id")) + gap)
    )
    postings = blocks.select(*keep, "idf", F.explode(F.arrays_zip(ids.alias("doc_id"), "word_counts", "doc_sizes")).alias("_p"))
    return postings.select(*keep, F.col("_p.doc_id").alias("doc_id"), (weights.term_frequency(F.col("_p.word_counts"), F.col("_p.doc_sizes")) * F.col("idf")).alias("weight"))


def _bars(blocks: DataFrame, searched: DataFrame, k: int, opened_first: int) -> DataFrame:
    """`(query_id, word, _bar)`: the highest score that a word's block must have to hold one of the k best documents of a search.

    The `opened_first` best blocks of each searched word give a score that the
    k-th best document reaches at least; other words of the search can add
    their highest scores.
    """
    heads = blocks.select("word", "block", "max_tfidf").join(searched.select("word").distinct(), "word", "left_semi")
    first = top_k(heads, ["word"], [F.desc("max_tfidf"), F.asc("block")], opened_first)
    opened = blocks.join(first.select("word", "block"), ["word", "block"], "left_semi")
    least = best_documents(searched, read_postings(opened, "word"), k).where(F.col("rank") == k).select("query_id", F.col("score").alias("_least"))
    tops = searched.select("query_id", "word").join(first.where("rank = 1").select("word", F.col("max_tfidf").alias("_top")), "word")
    together = tops.groupBy("query_id").agg(F.sum("_top").alias("_tops"))
    # Sums that differ only by the order of their addition count as equal, so a block just below the bound stays.
    bar = F.coalesce(F.col("_least") - 1e-9 - F.col("_tops") + F.col("_top"), F.lit(0.0))
    return tops.join(together, "query_id").join(least, "query_id", "left").select("query_id", "word", bar.alias("_bar"))


def needed_blocks(blocks: DataFrame, searched: DataFrame, k: int, opened_first: int = 2) -> DataFrame:
    """`(query_id, word, block)`: blocks that may hold one of the k best documents of a search `(query_id, word)`.

    Reads only the blocks' highest scores, but for the `opened_first` best
    blocks of each searched word.
    """
    heads = blocks.select("word", "block", "max_tfidf").join(_bars(blocks, searched, k, opened_first), "word")
    return heads.where(F.col("max_tfidf") >= F.col("_bar")).select("query_id", "word", "block")


def search_blocks(blocks: DataFrame, searched: DataFrame, k: int = 10, opened_first: int = 2) -> DataFrame:
    """`(query_id, rank, doc_id, score)`: the k documents with the largest summed scores for each search's distinct words.

    A block is opened once if any search needs it, however many do.
    """
    lowest = _bars(blocks, searched, k, opened_first).groupBy("word").agg(F.min("_bar").alias("_bar"))
    opened = blocks.join(lowest, "word").where(F.col("max_tfidf") >= F.col("_bar"))
    return best_documents(searched, read_postings(opened, "word"), k)
