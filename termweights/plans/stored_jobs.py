"""Jobs over stored stage lines of earlier runs.

`term_count_lines` and `doc_size_lines` hold the text lines of the
term-count and document-size stages with the part file they came from. These
jobs validate and load them, finish an interrupted run from them, or merge
fresh counts into them. Lines that cannot be loaded are set aside in a
quarantine table with their row_id and reason; they never fail the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweights import session
from termweights.operators import counts as C
from termweights.operators import scoring as S
from termweights.sources import listing, stage_text
from termweights.sources.tables import read_table


def _lines(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name).select("row_id", "line")


def _root(spark: SparkSession, job: str, output_root: str | None) -> str:
    return (output_root or session.job_dir(spark, job)).rstrip("/")


def quarantine(rejected: DataFrame, path: str) -> None:
    """Write rejected lines `(row_id, line, reason)` as a Parquet table at `path`."""
    rejected.write.mode("overwrite").parquet(path)


def validate_term_count_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """`(row_id, line, reason)` of stored term-count lines that cannot be loaded."""
    return stage_text.load_term_count_lines(_lines(spark, tables_dir, "term_count_lines")).rejected


def validate_doc_size_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """`(row_id, line, reason)` of stored document-size lines that cannot be loaded."""
    return stage_text.load_doc_size_lines(_lines(spark, tables_dir, "doc_size_lines")).rejected


def read_term_counts(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """`(doc_id, word, word_count)` of the valid stored term-count lines.

    The rejected lines go to `<output_root>/quarantine`.
    """
    loaded = stage_text.load_term_count_lines(_lines(spark, tables_dir, "term_count_lines"))
    quarantine(loaded.rejected, _root(spark, "read_term_counts", output_root) + "/quarantine")
    return loaded.rows


def read_doc_sizes(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """`(doc_id, word, word_count, doc_size)` of the valid stored document-size lines."""
    loaded = stage_text.load_doc_size_lines(_lines(spark, tables_dir, "doc_size_lines"))
    quarantine(loaded.rejected, _root(spark, "read_doc_sizes", output_root) + "/quarantine")
    return loaded.rows


def _valid_docs(rows: DataFrame) -> DataFrame:
    return rows.select("doc_id").distinct().agg(F.count(F.lit(1)).alias("num_docs"))


def resume_from_term_counts(
    spark: SparkSession, tables_dir: str, num_docs: int | None = None, output_root: str | None = None
) -> DataFrame:
    """Finish a run from stored term-count lines.

    Valid lines give the counts; sizes are re-summed per document and
    frequencies counted per word. `num_docs` defaults to the documents among
    the valid lines. Writes the quarantine, the DocSize and the TFIDF folders
    under `output_root` and returns the score rows.
    """
    root = _root(spark, "resume_from_term_counts", output_root)
    loaded = stage_text.load_term_count_lines(_lines(spark, tables_dir, "term_count_lines"))
    quarantine(loaded.rejected, root + "/quarantine")
    counts = session.stored(loaded.rows, "loaded-counts")
    scores = session.stored(S.score_counts(counts, _valid_docs(counts) if num_docs is None else num_docs), "scores")
    stage_text.write_doc_sizes(scores, root + "/DocSize")
    stage_text.write_scores(scores.select("doc_id", "word", "tfidf"), root + "/TFIDF")
    return scores


def resume_from_doc_sizes(
    spark: SparkSession, tables_dir: str, num_docs: int | None = None, output_root: str | None = None
) -> DataFrame:
    """Finish a run from stored document-size lines, keeping the stored sizes.

    Writes the quarantine and the TFIDF folder under `output_root` and
    returns the score rows.
    """
    root = _root(spark, "resume_from_doc_sizes", output_root)
    loaded = stage_text.load_doc_size_lines(_lines(spark, tables_dir, "doc_size_lines"))
    quarantine(loaded.rejected, root + "/quarantine")
    # Checked and parsed once; scores, their folder and the result all start from these rows.
    sized = session.stored(loaded.rows, "loaded-sizes")
    scores = session.stored(S.score(sized, _valid_docs(sized) if num_docs is None else num_docs), "scores")
    stage_text.write_scores(scores.select("doc_id", "word", "tfidf"), root + "/TFIDF")
    return scores


def merge_term_counts(stored: DataFrame, fresh: DataFrame, fresh_docs: DataFrame) -> DataFrame:
    """Upsert fresh term counts into stored ones, document by document.

    Every document listed in `fresh_docs` loses all its stored rows, even
    when it has no fresh tokens. Returns `(doc_id, word, word_count, origin)`.
    Merging the same input twice gives the same table.
    """
    kept = stored.join(fresh_docs.select("doc_id"), "doc_id", "left_anti")
    return kept.select("doc_id", "word", "word_count", F.lit("stored").alias("origin")).unionByName(
        fresh.select("doc_id", "word", "word_count", F.lit("fresh").alias("origin"))
    )


def merge_term_count_tables(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Merge the directory's fresh term counts into the stored term-count lines.

    Writes the quarantine of invalid stored lines and the merged table (as
    Parquet, which holds any document id) under `output_root`.
    """
    root = _root(spark, "merge_term_count_tables", output_root)
    loaded = stage_text.load_term_count_lines(_lines(spark, tables_dir, "term_count_lines"))
    quarantine(loaded.rejected, root + "/quarantine")
    corpus = listing.read_listing_corpus(spark, tables_dir)
    merged = merge_term_counts(loaded.rows, C.corpus_term_counts(corpus), corpus.doc_ids)
    merged.write.mode("overwrite").parquet(root + "/merged")
    return merged
