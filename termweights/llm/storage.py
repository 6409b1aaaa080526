"""Shared steps of the operators: bounded Python batches and written intermediates."""

from __future__ import annotations

from pyspark.sql import SparkSession

from termweights.session import stored as stored

BATCH_BYTES = 4 << 20


def bound_batches(spark: SparkSession) -> None:
    """Keep what one Arrow batch brings to a Python worker near BATCH_BYTES, however long the texts are."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
