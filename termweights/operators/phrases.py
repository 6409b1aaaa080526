"""Neighbouring words: how much more often than chance they meet, and where typed phrases occur."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweights.functions.tokens import token_array
from termweights.session import stored


def word_pairs(rows: DataFrame) -> DataFrame:
    """`(first_word, second_word, pair_count, doc_freq, lift)` of neighbouring tokens within the rows `(doc_id, text)`.

    `lift` is how many times more often the two meet than if first and second
    words were drawn independently. Pairs are counted per document before they
    are shuffled by pair, so a pair found everywhere arrives as one row a
    document and task.
    """
    tokens = rows.select("doc_id", token_array("text").alias("_tokens")).where(F.size("_tokens") > 1)
    pairs = F.arrays_zip(F.slice("_tokens", F.lit(1), F.size("_tokens") - 1).alias("a"), F.slice("_tokens", F.lit(2), F.size("_tokens") - 1).alias("b"))
    found = tokens.select("doc_id", F.explode(pairs).alias("_pair")).select("doc_id", F.col("_pair.a").alias("first_word"), F.col("_pair.b").alias("second_word"))
    per_doc = found.groupBy("doc_id", "first_word", "second_word").agg(F.count(F.lit(1)).alias("n"))
    counted = stored(
        per_doc.groupBy("first_word", "second_word").agg(F.sum("n").alias("pair_count"), F.count(F.lit(1)).alias("doc_freq")), "word-pairs"
    )
    firsts = counted.groupBy("first_word").agg(F.sum("pair_count").alias("_firsts"))
    seconds = counted.groupBy("second_word").agg(F.sum("pair_count").alias("_seconds"))
    total = counted.agg(F.sum("pair_count").cast("double").alias("total")).scalar()
    lift = F.col("pair_count") * total / (F.col("_firsts").cast("double") * F.col("_seconds"))
    return counted.join(firsts, "first_word").join(seconds, "second_word").select("first_word", "second_word", "pair_count", "doc_freq", lift.alias("lift"))


def _steps(tokens: Column) -> Column:
    """Each token with the next one (`''` after the last), as structs `(word, next)`."""
    steps = F.arrays_zip(tokens.alias("word"), F.slice(tokens, F.lit(2), F.size(tokens)).alias("next"))
    return F.transform(steps, lambda step: F.struct(step["word"].alias("word"), F.coalesce(step["next"], F.lit("")).alias("next")))


def _asked(phrases: DataFrame) -> DataFrame:
    return phrases.select("phrase_id", token_array("phrase").alias("tokens")).where(F.size("tokens") > 0)


def _asked_steps(asked: DataFrame) -> DataFrame:
    """`(tokens, offset, word, next)`: the neighbours that make up each phrase; a phrase of one token is followed by any."""
    steps = asked.select("tokens").distinct().select("tokens", F.posexplode(_steps(F.col("tokens"))).alias("offset", "_step"))
    steps = steps.select("tokens", "offset", "_step.word", "_step.next")
    return steps.where((F.size("tokens") == 1) | (F.col("next") != ""))


def position_index(rows: DataFrame, phrases: DataFrame | None = None) -> DataFrame:
    """`(word, next, row_id, doc_id, positions)`: where each token stands in the rows `(row_id, doc_id, text)`; row ids must be unique.

    Positions are given for every `next` token, and under `next = ''` whatever
    follows. With `phrases` only what these need is indexed, so the other
    tokens are never shuffled.
    """
    tokens = rows.select("row_id", "doc_id", F.posexplode(_steps(token_array("text"))).alias("_at", "_step"))
    tokens = tokens.select("row_id", "doc_id", "_at", "_step.word", F.explode(F.array_distinct(F.array("_step.next", F.lit("")))).alias("next"))
    if phrases is not None:
        wanted = stored(_asked_steps(_asked(phrases)).select("word", "next").distinct(), "phrase-words")
        tokens = tokens.join(wanted, ["word", "next"], "left_semi")
    return tokens.groupBy("word", "next", "row_id", "doc_id").agg(F.collect_list("_at").alias("positions"))


def find_phrases(index: DataFrame, phrases: DataFrame) -> DataFrame:
    """`(phrase_id, doc_id, occurrences)`: where the tokens of `phrases (phrase_id, phrase)` stand next to each other.

    Each phrase is looked up by the two neighbours that the fewest rows hold.
    Its other neighbours are then looked for at the places which those suggest,
    so phrases of common words are only tried where two of them meet.
    Phrases without tokens have no rows; equal phrases are searched for once.
    """
    asked, key = _asked(phrases), ["word", "next"]
    steps = _asked_steps(asked)
    used = index.join(steps.select(key).distinct(), key, "left_semi")
    spread = used.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    known = steps.join(spread, key, "left")
    rarest = known.groupBy("tokens").agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", *key)).alias("rarest"))
    anchors = rarest.where("rarest.n > 0").select("tokens", "rarest.word", "rarest.next", F.col("rarest.offset").alias("own"))
    starts = used.join(anchors, key).select("tokens", "own", "row_id", "doc_id", F.explode("positions").alias("at"))
    starts = starts.select("tokens", "own", "row_id", "doc_id", (F.col("at") - F.col("own")).alias("start")).where("start >= 0")

    others = starts.where(F.size("tokens") > 2).join(steps, "tokens").where("offset != own")
    held = others.join(used.select(*key, "row_id", "positions"), [*key, "row_id"]).where(F.array_contains("positions", F.col("start") + F.col("offset")))
    whole = held.groupBy("tokens", "row_id", "doc_id", "start").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") == F.size("tokens") - 2)
    found = whole.select("tokens", "doc_id").unionByName(starts.where(F.size("tokens") <= 2).select("tokens", "doc_id"))
    return found.groupBy("tokens", "doc_id").agg(F.count(F.lit(1)).alias("occurrences")).join(asked, "tokens").select("phrase_id", "doc_id", "occurrences")
