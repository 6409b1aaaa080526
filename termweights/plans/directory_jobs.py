"""Jobs over one input directory, given as its listing and its read lines.

The directory is described by `corpus_entries` (one row per listed entry)
and `corpus_lines` (the decoded lines of its files). Document ids are the
file paths as listed. Jobs that write text folders put them under the
session's shared folder unless an output location is passed.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweights import session
from termweights.functions import weights
from termweights.functions.tokens import token_array, token_count
from termweights.operators import counts as C
from termweights.operators import frequency_model
from termweights.operators import index as I
from termweights.operators import scoring as S
from termweights.operators.phrases import word_pairs
from termweights.operators.ranking import highest, top_k
from termweights.plans import pipeline
from termweights.sources import listing, stage_text
from termweights.sources.directory import read_corpus_directory
from termweights.sources.tables import read_chunk_corpus


def read_corpus_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """`(doc_id, byte_offset, line)`: every line of every document, once."""
    entries, lines = listing.read_listing(spark, tables_dir)
    return listing.document_lines(entries, lines).select("doc_id", "byte_offset", "line")


def corpus_size_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """`(num_docs)`: documents of the directory, empty files included."""
    entries, _ = listing.read_listing(spark, tables_dir)
    return listing.document_ids(entries).agg(F.count(F.lit(1)).alias("num_docs"))


def directory_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full score rows of the directory's documents."""
    return S.tfidf(listing.read_listing_corpus(spark, tables_dir))


def unwritable_document_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """`(doc_id, reason)`: ids holding '@', a tab or a line break, checked before any write."""
    entries, _ = listing.read_listing(spark, tables_dir)
    return stage_text.unwritable_ids(listing.document_ids(entries))


def excluded_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """`(path, reason, n_lines)`: listing entries that are not documents."""
    entries, lines = listing.read_listing(spark, tables_dir)
    excluded = entries.select("path", listing.exclusion_reason().alias("reason")).where(F.col("reason").isNotNull())
    per_file = (
        listing.unique_lines(lines).groupBy("file_name").agg(F.count(F.lit(1)).alias("n_lines"))
    )
    joined = excluded.join(per_file, excluded["path"] == per_file["file_name"], "left")
    return joined.select("path", "reason", F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"))


def _per_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """`(doc_id, n_lines, n_tokens)` for every document, zeros for empty files."""
    entries, lines = listing.read_listing(spark, tables_dir)
    doc_lines = listing.document_lines(entries, lines)
    stats = doc_lines.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum(token_count("line")).cast("long").alias("n_tokens")
    )
    return listing.document_ids(entries).join(stats, "doc_id", "left").select(
        "doc_id",
        F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce("n_tokens", F.lit(0)).cast("long").alias("n_tokens"),
    )


def empty_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """`(doc_id, n_lines)`: documents without a token, which still count."""
    return _per_document(spark, tables_dir).where(F.col("n_tokens") == 0).select("doc_id", "n_lines")


def corpus_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: num_docs, empty_docs, n_lines, total_tokens, distinct_words, max_doc_size."""
    docs = _per_document(spark, tables_dir)
    doc_stats = docs.agg(
        F.count(F.lit(1)).alias("num_docs"),
        F.count(F.when(F.col("n_tokens") == 0, 1)).alias("empty_docs"),
        F.coalesce(F.sum("n_lines"), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.sum("n_tokens"), F.lit(0)).cast("long").alias("total_tokens"),
        F.coalesce(F.max("n_tokens"), F.lit(0)).cast("long").alias("max_doc_size"),
    )
    corpus = listing.read_listing_corpus(spark, tables_dir)
    vocab = C.tokenize(corpus.rows).select("word").distinct().agg(F.count(F.lit(1)).alias("distinct_words"))
    return doc_stats.select(
        "num_docs", "empty_docs", "n_lines", "total_tokens", vocab.scalar().alias("distinct_words"), "max_doc_size"
    )


def rare_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """`(word, doc_id)`: words occurring exactly once in the whole directory."""
    counts = C.corpus_term_counts(listing.read_listing_corpus(spark, tables_dir))
    totals = counts.groupBy("word").agg(F.sum("word_count").alias("_total"), F.min("doc_id").alias("doc_id"))
    return totals.where(F.col("_total") == 1).select("word", "doc_id")


def top_terms_per_file(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """`(doc_id, rank, word, tfidf)`: the k highest-scoring words of each file."""
    scores = directory_scores(spark, tables_dir)
    ranked = top_k(scores, ["doc_id"], [F.desc("tfidf"), F.asc("word")], k)
    return ranked.select("doc_id", F.col("rank").cast("int"), "word", "tfidf")


def vocabulary_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """`(word, doc_freq, total_count, idf, max_tfidf)` of every word of the directory."""
    corpus = listing.read_listing_corpus(spark, tables_dir)
    sized = C.with_doc_size(C.corpus_term_counts(corpus))
    per_word = sized.groupBy("word").agg(
        F.count(F.lit(1)).alias("doc_freq"),
        F.sum("word_count").cast("long").alias("total_count"),
        F.max(weights.term_frequency()).alias("_max_tf"),
    )
    idf = weights.inverse_doc_frequency(C.num_docs_column(corpus.num_docs()), "doc_freq")
    return per_word.select("word", "doc_freq", "total_count", idf.alias("idf"), (F.col("_max_tf") * idf).alias("max_tfidf"))


def identical_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """`(doc_id, group_id, group_size)`: files holding the same words equally often, in groups of two or more."""
    counts = C.corpus_term_counts(listing.read_listing_corpus(spark, tables_dir))
    return I.identical_bags(counts).where(F.col("group_size") >= 2)


def _output_dir(spark: SparkSession, job: str, output_dir: str | None) -> str:
    return output_dir if output_dir else session.job_dir(spark, job)


LEFT_OUT = "-left-out"


def _report_left_out(spark: SparkSession, tables_dir: str, written: stage_text.Written) -> DataFrame:
    """Write the documents that a text folder lacks as a table beside it, named after it with LEFT_OUT; return the written rows."""
    unwritable_document_ids(spark, tables_dir).write.mode("overwrite").parquet(written.path.rstrip("/") + LEFT_OUT)
    return written.rows


def write_term_counts(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the directory's term counts as a text folder, and a table of the ids left out beside it; return `(line_no, line)`."""
    counts = C.corpus_term_counts(listing.read_listing_corpus(spark, tables_dir))
    out = stage_text.write_term_counts(counts, _output_dir(spark, "write_term_counts", output_dir), number=True)
    return _report_left_out(spark, tables_dir, out)


def write_doc_sizes(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the directory's counts with sizes as a text folder, and a table of the ids left out beside it; return `(line, doc_order)`."""
    sized = C.with_doc_size(C.corpus_term_counts(listing.read_listing_corpus(spark, tables_dir)))
    out = stage_text.write_doc_sizes(sized, _output_dir(spark, "write_doc_sizes", output_dir), number=True)
    return _report_left_out(spark, tables_dir, out)


def write_scores(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the directory's scores as a text folder, and a table of the ids left out beside it; return `(line_no, doc_word, tfidf, line)`."""
    scores = directory_scores(spark, tables_dir).select("doc_id", "word", "tfidf")
    out = stage_text.write_scores(scores, _output_dir(spark, "write_scores", output_dir), number=True)
    return _report_left_out(spark, tables_dir, out)


def score_corpus_directory(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Score the directory and replace the three stage folders under `output_root`.

    Returns the scores of every document, including those whose ids cannot
    be written as text.
    """
    corpus = listing.read_listing_corpus(spark, tables_dir)
    result = pipeline.run(corpus, _output_dir(spark, "score_corpus_directory", output_root))
    return result.scores


def stage_summary(spark: SparkSession, output_root: str) -> DataFrame:
    """`(stage, n_lines)`: the line count of each stage folder under `output_root`."""
    parts = [
        spark.read.text(path).agg(F.count(F.lit(1)).alias("n_lines")).select(F.lit(stage).alias("stage"), "n_lines")
        for stage, path in pipeline.stage_paths(output_root).items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def replace_stage_outputs(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Rerun the directory scoring into `output_root`, replacing only its three stage folders.

    Returns `(stage, n_lines)` read back from the replaced folders.
    """
    root = _output_dir(spark, "replace_stage_outputs", output_root)
    pipeline.run(listing.read_listing_corpus(spark, tables_dir), root)
    return stage_summary(spark, root)


def restart_after_failed_run(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Rerun the directory scoring after an earlier run stopped or failed.

    The input is checked first: if a listing table is missing the job raises
    before any folder is touched, so the last complete outputs stay. All
    results are computed before the first stage folder is replaced. Returns
    `(stage, n_lines)` of the folders after the run.
    """
    root = _output_dir(spark, "restart_after_failed_run", output_root)
    for name in ("corpus_entries", "corpus_lines"):
        path = f"{tables_dir.rstrip('/')}/{name}.parquet"
        if not session.path_exists(spark, path):
            raise FileNotFoundError(f"input table {path} is missing; earlier outputs under {root} are left as they are")
    pipeline.run(listing.read_listing_corpus(spark, tables_dir), root)
    return stage_summary(spark, root)


def approx_vocabulary_size(spark: SparkSession, tables_dir: str, rsd: float = 0.005) -> DataFrame:
    """`(distinct_words_estimate)`: a HyperLogLog++ count of distinct tokens.

    The sketch is merged across tasks, so no exact distinct set is built;
    the relative standard deviation `rsd` of 0.5% keeps the estimate well
    within 2%.
    """
    tokens = C.tokenize(listing.read_listing_corpus(spark, tables_dir).rows)
    return tokens.agg(F.approx_count_distinct("word", rsd).cast("long").alias("distinct_words_estimate"))


def approx_frequent_terms(spark: SparkSession, tables_dir: str, support: float = 0.001, tracked: int = 100_000) -> DataFrame:
    """`(word, occurrences_estimate)`: words making up at least `support` of all tokens.

    One pass over the tokens with a frequent-items sketch of at most
    `tracked` words a task, whatever the vocabulary. An estimate is never too
    low, and too high by at most 3.5 / `tracked` of all tokens, so no frequent
    word is missed.
    """
    tokens = C.tokenize(listing.read_listing_corpus(spark, tables_dir).rows)
    most = math.ceil(2 / support)
    found = tokens.agg(
        F.call_function("approx_top_k", F.col("word"), F.lit(most), F.lit(tracked)).alias("_top"), F.count(F.lit(1)).alias("_total")
    )
    return (
        found.select("_total", F.explode("_top").alias("_word"))
        .where(F.col("_word.count") >= F.lit(support) * F.col("_total"))
        .select("_word.item", "_word.count")
        .toDF("word", "occurrences_estimate")
    )


def key_lines_per_file(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """`(doc_id, rank, byte_offset, line, score)`: the k lines of each file whose distinct words have the largest summed scores."""
    entries, lines = listing.read_listing(spark, tables_dir)
    doc_lines = listing.document_lines(entries, lines)
    scores = S.tfidf(listing.listing_corpus(entries, lines)).select("doc_id", "word", "tfidf")
    words = doc_lines.select("doc_id", "line_id", "byte_offset", F.explode(F.array_distinct(token_array("line"))).alias("word"))
    sums = words.join(scores, ["doc_id", "word"]).groupBy("doc_id", "line_id", "byte_offset").agg(F.sum("tfidf").alias("score"))
    ranked = top_k(sums, ["doc_id"], [highest("score"), F.asc("byte_offset"), F.asc("line_id")], k)
    return ranked.join(doc_lines.select("line_id", "line"), "line_id").select(
        "doc_id", F.col("rank").cast("int"), "byte_offset", "line", "score"
    )


def phrase_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """`(first_word, second_word, pair_count, doc_freq, lift)` of all words that stand next to each other in a line."""
    return word_pairs(listing.read_listing_corpus(spark, tables_dir).rows)


def score_new_files(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Score the directory's files by the word frequencies of the chunk collection, which are first stored under `output_root`.

    Returns `(doc_id, word, word_count, doc_size, doc_freq, tfidf)`, without
    a score where the collection lacks the word.
    """
    folder = f"{_output_dir(spark, 'score_new_files', output_root).rstrip('/')}/frequencies"
    model = frequency_model.store_model(read_chunk_corpus(spark, tables_dir), folder)
    return frequency_model.score_new(listing.read_listing_corpus(spark, tables_dir), model)


def score_file_directory(spark: SparkSession, folder: str) -> DataFrame:
    """`(doc_id, word, word_count, doc_size, doc_freq, tfidf)` of every file directly in a folder of text files, each read once."""
    corpus = read_corpus_directory(spark, folder)
    return S.score_counts(session.stored(C.corpus_term_counts(corpus), "term-counts"), corpus.num_docs())


def scoring_run_report(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Score the directory into its three stage folders and account for all that was read.

    Returns `(outcome, documents, n_lines, tokens, pairs)`, a row for each of
    the outcomes written, empty, unwritable and ignored. The same for every
    file is kept as `Files` under the output root, and the unwritable ids as
    `LeftOut`.
    """
    root = _output_dir(spark, "scoring_run_report", output_root).rstrip("/")
    entries, lines = listing.read_listing(spark, tables_dir)
    corpus = listing.listing_corpus(entries, lines)
    result = pipeline.run(corpus, root)
    result.left_out.write.mode("overwrite").parquet(f"{root}/LeftOut")
    read = listing.unique_lines(lines).select(F.col("file_name").alias("doc_id"))
    totals = pipeline.account(result, corpus.doc_ids, read, f"{root}/Files")
    rows = [(outcome, *(own[name] for name in ("documents", "n_lines", "tokens", "pairs"))) for outcome, own in totals.items()]
    return spark.createDataFrame(rows, "outcome string, documents long, n_lines long, tokens long, pairs long")
