"""Jobs over web pages: legacy archives to WARC, and main text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweights import session
from termweights.llm import archives, main_text
from termweights.llm.storage import stored
from termweights.sources.tables import read_table


def convert_archives(spark: SparkSession, legacy_folder: str) -> DataFrame:
    """Write the ARC files of a folder as WARC files, read those back and list their pages.

    `page_id` is the number in a response's X-Page-Id field; the smallest
    holds the payload that others repeat, which `refers_to` names.
    """
    page_id = archives.http_field("x-page-id").cast("long")
    folder = session.scratch_dir(spark, "warc")
    archives.write_archives(archives.mark_revisits(archives.read_legacy_archives(spark, legacy_folder), order=page_id), folder)
    read = archives.read_archives(spark, folder).where(F.col("record_type").isin("response", "revisit"))
    pages = stored(read.select("record_id", "record_type", "refers_to", page_id.alias("page_id"), "payload_bytes", "payload_digest"), "archived-pages")
    firsts = pages.where("record_type = 'response'").select(
        F.col("record_id").alias("refers_to"), F.col("page_id").alias("first_page"), F.col("payload_bytes").alias("first_bytes")
    )
    return pages.join(firsts, "refers_to", "left").select(
        "page_id", F.coalesce("first_bytes", "payload_bytes").alias("payload_bytes"), "payload_digest", "record_type", F.col("first_page").alias("refers_to")
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return main_text.extract_main_text(pages).select("page_id", "url", "text", "n_chars")
