"""Quality rules: text statistics, and an ordered list of threshold rules learned from labelled documents."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweights.llm.storage import bound_batches, stored

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marks", "n_distinct")
STATISTICS_TYPE = ", ".join(f"{name} long" for name in COUNTS)

#: What the learned rules compare with thresholds: each is a count per word (or per line) of the text.
RATIOS = {
    "chars_per_word": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "marks_per_word": ("n_marks", "n_words"),
    "capitals_per_word": ("n_capitals", "n_words"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "distinct_words": ("n_distinct", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "words": ("n_words", None),
}


def _words_in_repeated_windows(words: list[bytes], width: int = 3) -> int:
    if len(words) <= width:
        return 0
    ids = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = len(words) - width + 1
    keys = np.zeros(windows, np.uint64)
    for i in range(width):
        keys = keys * np.uint64(0x9E3779B97F4A7C15) + ids[i : i + windows]
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    repeated = np.zeros(windows, bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    covered = np.zeros(len(words), bool)
    for i in range(width):
        covered[i : i + windows] |= repeated
    return int(covered.sum())


def text_statistics(text: str | None) -> tuple[int, ...]:
    """COUNTS of one text; words are runs without ASCII white space, and null counts as empty."""
    text = text or ""
    raw = text.encode("utf-8", "replace")
    words = raw.split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    letters = np.frombuffer(raw, np.uint8)
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        _words_in_repeated_windows(words),
        len(lines),
        int(((letters >= 65) & (letters <= 90)).sum()),
        text.count("!") + text.count("?"),
        len(set(words)),
    )


def _statistics(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([text_statistics(text) for text in texts], columns=COUNTS)


def with_statistics(docs: DataFrame, name: str = "statistics") -> DataFrame:
    """Add a struct column with the COUNTS of `text`. A column of that name is replaced."""
    bound_batches(docs.sparkSession)
    return docs.withColumn(name, F.pandas_udf(_statistics, STATISTICS_TYPE)("text"))


def base_failed(statistics: str = "statistics") -> Column:
    """Fewer than 50 words, or over half the words inside repeated three-word windows."""
    s = F.col(statistics)
    return (s["n_words"] < 50) | (100 * s["n_repeat_words"] > 50 * s["n_words"])


def ratio(name: str, statistics: str = "statistics") -> Column:
    """One of RATIOS as a Spark expression; a text without words has 0."""
    over, under = RATIOS[name]
    value = F.col(statistics)[over].cast("double")
    return value if under is None else value / F.greatest(F.col(statistics)[under], F.lit(1))


@dataclass(frozen=True)
class Condition:
    """`feature <= threshold`, or `feature > threshold` if `above`."""

    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = ratio(self.feature)
        return value > self.threshold if self.above else value <= self.threshold

    def holds(self, features: dict[str, np.ndarray]) -> np.ndarray:
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def _covers(rule: Rule, features: dict[str, np.ndarray], n: int) -> np.ndarray:
    return reduce(np.logical_and, (c.holds(features) for c in rule), np.ones(n, bool))


def _grow(features: dict[str, np.ndarray], bad: np.ndarray, conditions: list[Condition], masks: np.ndarray, most: int) -> Rule:
    """Add the condition with the highest information gain until only bad rows are covered."""
    rule: list[Condition] = []
    inside = np.ones(len(bad), bool)
    while len(rule) < most and (~bad & inside).any():
        p, n = (bad & inside).sum(), inside.sum()
        p2, n2 = masks[:, bad & inside].sum(1), masks[:, inside].sum(1)
        gain = np.where(p2 > 0, p2 * (np.log2(np.maximum(p2, 1) / np.maximum(n2, 1)) - np.log2(p / n)), 0)
        best = int(gain.argmax())
        if gain[best] <= 1e-9:
            break
        rule.append(conditions[best])
        inside &= masks[best]
    return tuple(rule)


def _centred(rule: Rule, features: dict[str, np.ndarray], bad: np.ndarray, rows: np.ndarray) -> Rule:
    """The rule with each threshold midway between the nearest good row that it leaves out and the next bad row inside."""
    out = []
    for condition in rule:
        sign = 1 if condition.above else -1
        value, holds = sign * features[condition.feature], condition.holds(features)
        outer = value[rows & ~bad & ~holds]
        inner = value[rows & bad & (value > outer.max())] if len(outer) else outer
        if len(inner):
            condition = Condition(condition.feature, condition.above, sign * float(outer.max() + inner.min()) / 2)
        out.append(condition)
    return tuple(out)


def learn_rules(
    features: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.95, least_found: int = 3, max_conditions: int = 3, cuts: int = 64
) -> list[Rule]:
    """Rules that together find the bad rows, by sequential covering.

    A rule is grown on two thirds of the rows left and pruned, last condition
    first, on the other third, by the share it finds less the good rows it
    hits. Its thresholds are then centred between good and bad rows, so a
    clean text slightly off the labelled ones still passes. It is kept if at
    least `precision` of what it covers is bad and it finds `least_found` bad
    rows; the rows that it covers then go, and the search goes on until a rule
    fails.
    """
    rules: list[Rule] = []
    left = np.ones(len(bad), bool)
    fold = np.arange(len(bad)) % 3 == 2
    conditions = [
        Condition(name, above, float(cut))
        for name, values in features.items()
        for cut in np.unique(np.quantile(values, np.linspace(0, 1, cuts + 1)[1:-1]))
        for above in (True, False)
    ] if len(bad) else []
    masks = np.array([c.holds(features) for c in conditions])
    while conditions and (bad & left & ~fold).any():
        grown = left & ~fold
        rule = _grow({k: v[grown] for k, v in features.items()}, bad[grown], conditions, masks[:, grown], max_conditions)

        def worth(candidate: Rule) -> float:
            hit = _covers(candidate, features, len(bad)) & left & fold
            return float(((bad & hit).sum() - (~bad & hit).sum()) / max(hit.sum(), 1))

        if rule:
            rule = max((rule[:k] for k in range(len(rule), 0, -1)), key=worth)
            rule = _centred(rule, features, bad, left)
        hit = _covers(rule, features, len(bad)) & left
        found = (bad & hit).sum()
        if not rule or found < least_found or found < precision * hit.sum():
            break
        rules.append(rule)
        left &= ~hit
    return rules


def fit_rules(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000, **options) -> list[Rule]:
    """Learn rules from `docs (doc_id, text)` and `labels (doc_id, quality)`, where quality 0 is bad.

    At most `max_labelled` labelled documents are used, picked by a hash of
    their id; the statistics of those alone reach the driver. Rows with a
    null id, text or label are left out; a document with several labels takes
    the lowest.
    """
    chosen = (
        labels.where("doc_id is not null and quality is not null")
        .groupBy("doc_id").agg(F.min("quality").alias("_quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    )
    # Written first, so that only labelled texts are counted.
    known = stored(docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "labelled-texts")
    rows = (
        with_statistics(known).where(~base_failed())
        .select("doc_id", (F.col("_quality") == 0).alias("bad"), *(ratio(name).alias(name) for name in RATIOS))
        .orderBy(F.xxhash64("doc_id"), *RATIOS).limit(max_labelled).toPandas()
    )
    return learn_rules({name: rows[name].to_numpy(float) for name in RATIOS}, rows["bad"].to_numpy(bool), **options)


def accepted(rules: list[Rule]) -> Column:
    """The ordered rules as one conditional expression over the `statistics` column: false at the first that holds."""
    verdict = F.when(base_failed(), F.lit(False))
    for rule in rules:
        verdict = verdict.when(reduce(Column.__and__, (c.column() for c in rule)), F.lit(False))
    return verdict.otherwise(F.lit(True))


def judge_documents(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Every row of `docs` with `statistics`, `base_failed` and `kept`; same-named columns are replaced."""
    return with_statistics(docs).withColumn("base_failed", base_failed()).withColumn("kept", accepted(rules))
