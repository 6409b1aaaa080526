"""The closest known word for words that no document contains.

Two edits can't touch all three thirds of a known word, so a word within two
edits has one of the thirds at nearly the same place (Li, Deng, Wang and Feng,
2011). Known words are indexed by their thirds, three rows each whatever their
length, and only words that share one are compared letter by letter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EDITS = 2


def folded(word: str) -> Column:
    """The form in which words are compared: lower case, with one small sigma."""
    return F.replace(F.lower(word), F.lit("ς"), F.lit("σ"))


def _third(length: Column, k: Column) -> tuple[Column, Column]:
    """Where the k-th third of a word begins, from 0, and its length."""
    start = F.floor(k * length / (EDITS + 1)).cast("int")
    return start, F.floor((k + 1) * length / (EDITS + 1)).cast("int") - start


def suggest(unknown: DataFrame, known: DataFrame) -> DataFrame:
    """`(word, suggestion, distance, doc_freq)`: for each of `unknown (word)` the closest of `known (word, doc_freq)`.

    The distance counts inserted, deleted and replaced characters of the
    folded words. Ties go to the word in more documents, then to the smaller
    one. A word without a known word within two edits keeps its row, with nulls.
    """
    asked = unknown.select("word", folded("word").alias("_asked")).distinct()
    best = F.min(F.struct((-F.col("doc_freq")).alias("less"), F.col("word").alias("suggestion"))).alias("_best")
    forms = known.groupBy(folded("word").alias("_known")).agg(best).withColumn("_length", F.char_length("_known"))

    k = F.explode(F.sequence(F.lit(0), F.lit(EDITS))).alias("_k")
    start, size = _third(F.col("_length"), F.col("_k"))
    thirds = forms.select("_known", "_best", "_length", k).where(size > 0)
    thirds = thirds.select("_known", "_best", "_length", "_k", F.col("_known").substr(start + 1, size).alias("_part"))

    own = F.char_length("_asked")
    lengths = F.explode(F.sequence(F.greatest(F.lit(1), own - EDITS), own + EDITS)).alias("_length")
    probes = asked.select("_asked").distinct().select("_asked", lengths).select("_asked", "_length", k)
    probes = probes.select("*", start.alias("_start"), size.alias("_size")).where((F.col("_size") > 0) & (F.col("_size") <= own))
    shifts = F.sequence(F.greatest(F.lit(0), F.col("_start") - EDITS), F.greatest(F.lit(0), F.col("_start") + EDITS))
    probes = probes.select("*", F.explode(shifts).alias("_at")).where(F.col("_at") + F.col("_size") <= own)
    probes = probes.select("_asked", "_length", "_k", F.col("_asked").substr(F.col("_at") + 1, F.col("_size")).alias("_part")).distinct()
    met = probes.join(thirds, ["_length", "_k", "_part"]).select("_asked", "_known", "_best")

    # Words of one or two letters may share none; of those of a length, all equally far, the most frequent one is enough.
    short = forms.where(F.col("_length") <= EDITS).groupBy("_length").agg(F.min(F.struct("_best", "_known")).alias("_top"))
    few = asked.where(own <= EDITS).select("_asked").distinct().join(F.broadcast(short.select("_top._known", "_top._best")))

    distance = F.levenshtein("_asked", "_known", EDITS)
    close = met.unionByName(few).select("_asked", distance.alias("distance"), "_best").where(F.col("distance") >= 0)
    chosen = close.groupBy("_asked").agg(F.min(F.struct("distance", "_best")).alias("_found"))
    return asked.join(chosen, "_asked", "left").select(
        "word", F.col("_found._best.suggestion").alias("suggestion"), F.col("_found.distance").alias("distance"), (-F.col("_found._best.less")).alias("doc_freq")
    )
