"""Find secrets in documents with regular expressions, led by an inverted index of trigrams.

From each rule's expression a Boolean query over trigrams is derived: every
match must hold all trigrams of at least one of the query's alternatives. The
postings of those trigrams are intersected, and only the documents left are
searched with the expression. Rules whose matches need hold no trigram are
searched for in every document.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweights.llm.storage import stored


@dataclass(frozen=True)
class Rule:
    """A kind of secret: an expression, and the least characters of one of its groups (0: the whole match)."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: Assignments, cloud access keys and long hexadecimal strings. A run of 24 or more characters matches
#: `{24,}` wherever `+` would match it whole, so the length is part of the expression where it can be.
BASE_RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

#: Secrets that name their issuer or format.
ISSUER_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("login_url", r"[a-z]{2,10}://[A-Za-z0-9._-]+:[A-Za-z0-9._!$-]{3,}@"),
)

Query = frozenset[frozenset[str]]
ANYTHING: Query = frozenset({frozenset()})
MOST_STRINGS = 64


def _trigrams(strings: set[str]) -> Query:
    return _simple({frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings})


def _simple(alternatives: set[frozenset[str]]) -> Query:
    """Without alternatives that ask for more than another one."""
    return frozenset(a for a in alternatives if not any(b < a for b in alternatives))


def _both(a: Query, b: Query) -> Query:
    return _simple({x | y for x in a for y in b})


def _analysed(items) -> tuple[set[str] | None, Query]:
    """What a parsed expression matches, in lower case, if that is a few strings; and what its matches must hold."""
    needed, run, exact = ANYTHING, {""}, True
    for kind, value in items:
        kind, texts, own = str(kind), None, ANYTHING
        if kind == "LITERAL":
            texts = {chr(value).lower()}
        elif kind == "IN" and all(str(k) == "LITERAL" for k, _ in value):
            texts = {chr(v).lower() for _, v in value}
        elif kind == "SUBPATTERN":
            texts, own = _analysed(value[-1])
        elif kind == "BRANCH":
            parts = [_analysed(branch) for branch in value[1]]
            texts = set().union(*(t for t, _ in parts)) if all(t is not None for t, _ in parts) else None
            own = _simple(set().union(*((_trigrams(t) if t is not None else q) for t, q in parts)))
        elif kind in ("MAX_REPEAT", "MIN_REPEAT"):
            least, most, repeated = value
            texts, own = _analysed(repeated)
            if (int(least), int(most)) == (0, 1) and texts is not None:
                texts = texts | {""}
            elif (int(least), int(most)) != (1, 1):
                own = ANYTHING if not least else _trigrams(texts) if texts is not None else own
                texts = None
        if texts is not None and len(run) * len(texts) <= MOST_STRINGS:
            run = {a + b for a in run for b in texts}
        else:
            needed = _both(_both(needed, _trigrams(run)), _trigrams(texts) if texts is not None else own)
            run, exact = {""}, False
    return (run if exact else None), _both(needed, _trigrams(run))


def trigram_query(pattern: str) -> Query:
    """Alternatives, each a set of lower-case trigrams; every match of `pattern` holds all trigrams of one of them.

    An empty alternative means that the expression has no mandatory trigram.
    """
    return _analysed(re._parser.parse(pattern))[1]


def trigram_postings(docs: DataFrame, trigrams: Sequence[str]) -> DataFrame:
    """`(trigram, doc_id)`: the inverted index of those trigrams over the lower-cased texts."""
    # The lambda's variable keeps the lowered text, which each trigram would make anew.
    held = F.transform(F.array(F.lower("text")), lambda low: F.filter(F.array(*map(F.lit, trigrams)), lambda trigram: F.contains(low, trigram)))[0]
    return docs.where("doc_id is not null and text is not null").select("doc_id", F.explode(held).alias("trigram")).distinct()


def candidates(postings: DataFrame, queries: dict[str, Query]) -> DataFrame:
    """`(doc_id, kinds)`: for each document the rules whose trigram query its postings fulfil."""
    held = postings.groupBy("doc_id").agg(F.collect_set("trigram").alias("held"))

    def fulfilled(query: Query) -> Column:
        needed = [F.size(F.array_intersect("held", F.array(*map(F.lit, sorted(a))))) == len(a) for a in sorted(query, key=sorted)]
        return reduce(Column.__or__, needed)

    kinds = F.array_compact(F.array(*(F.when(fulfilled(query), F.lit(kind)) for kind, query in queries.items())))
    return held.select("doc_id", kinds.alias("kinds")).where(F.size("kinds") > 0)


SPANS = "array<struct<start: int, place: int, kind: string, end: int>>"


AT_ONCE = 256


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def spans(rule: Rule, place: int) -> Column:
    """The leftmost non-overlapping matches of a rule in `text`, as SPANS in code points.

    The text is cut into pieces that each end with a match, so the pieces'
    lengths add up to the places. A last piece takes the rest.
    """
    text, pattern = F.col("text"), F.lit(rule.pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    pieces = F.regexp_extract_all(text, F.lit(f"(?s)(?:.*?(?:{rule.pattern})|.+)"), F.lit(0))
    values = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else found
    rows = F.arrays_zip(F.slice(pieces, F.lit(1), F.size(found)).alias("piece"), found.alias("match"), values.alias("value"))
    none = F.array().cast(SPANS)

    def add(done: Column, row: Column) -> Column:
        end = done["at"] + F.char_length(row["piece"])
        one = F.struct((end - F.char_length(row["match"])).alias("start"), F.lit(place).alias("place"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        kept = F.when(F.char_length(row["value"]) >= rule.least, F.array(one)).otherwise(none)
        return F.struct(end.alias("at"), F.concat(done["spans"], kept).alias("spans"))

    def add_some(rows: Column, done: Column, k: Column) -> Column:
        # Adding to an array copies it, so matches are gathered a few at a time.
        some = F.aggregate(F.slice(rows, k * AT_ONCE + 1, AT_ONCE), F.struct(done["at"].alias("at"), none.alias("spans")), add)
        return _once(some, lambda x: F.struct(x["at"].alias("at"), F.concat(done["spans"], F.array(x["spans"])).alias("spans")))

    def gather(rows: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPANS}>").alias("spans"))
        turns = F.sequence(F.lit(0), F.floor((F.size(rows) - 1) / AT_ONCE).cast("int"))
        return F.aggregate(turns, start, lambda done, k: add_some(rows, done, k), lambda done: F.flatten(done["spans"]))

    return F.when(text.rlike(rule.pattern), _once(rows, gather)).otherwise(none)


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = BASE_RULES + ISSUER_RULES) -> DataFrame:
    """`(doc_id, spans)`: every row of `docs` with its secrets as SPANS, ordered by start, then by rule.

    Null and empty texts have none. Rows with a null id aren't in the index
    and are searched in full; repeated rows each get their spans.
    """
    docs = docs.select("doc_id", "text")
    place = {rule.kind: i for i, rule in enumerate(rules)}
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    indexed = {kind: query for kind, query in queries.items() if frozenset() not in query}
    row = F.xxhash64("doc_id", "text")
    full = F.concat(F.array().cast(SPANS), *(spans(rule, place[rule.kind]) for rule in rules if rule.kind not in indexed))
    found = docs.select("doc_id", row.alias("row"), full.alias("spans"))
    if indexed:
        trigrams = sorted(set().union(*(a for query in indexed.values() for a in query)))
        postings = stored(trigram_postings(docs, trigrams), "trigram-postings")
        led = docs.join(candidates(postings, indexed), "doc_id").unionByName(
            docs.where("doc_id is null").withColumn("kinds", F.array(*map(F.lit, indexed)))
        )
        none = F.array().cast(SPANS)
        by_rule = (F.when(F.array_contains("kinds", rule.kind), spans(rule, place[rule.kind])).otherwise(none) for rule in rules if rule.kind in indexed)
        verified = led.select(row.alias("row"), F.concat(*by_rule).alias("more")).where(F.size("more") > 0).dropDuplicates(["row"])
        found = found.join(verified, "row", "left").withColumn("spans", F.concat("spans", F.coalesce("more", none)))
    return found.select("doc_id", F.array_sort("spans").alias("spans"))


def written(found: Column) -> Column:
    """Spans as text: `kind:start:end`, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
