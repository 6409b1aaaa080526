"""Sharding, spelling variants and source divergence, each against a plain version of what it computes."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from termweights.llm import document_jobs, sharding, source_divergence, spelling_variants

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


# Sharding


@pytest.mark.parametrize("size", [1, 2, 3, 7, 100, 1_009, 4_097])
def test_permutation_is_one_and_can_be_undone(spark, size):
    order = sharding.Permutation(size, seed=3)
    rows = spark.range(size).select("id", order.place_of(F.col("id")).alias("place")).withColumn("back", order.number_at(F.col("place"))).collect()
    assert sorted(row.place for row in rows) == list(range(size))
    assert all(row.back == row.id for row in rows)
    other = spark.range(size).select(sharding.Permutation(size, seed=4).place_of(F.col("id")).alias("place")).collect()
    assert size < 10 or [row.place for row in rows] != [row.place for row in other] != list(range(size))


def test_shards_are_even_and_the_same_for_any_files(spark):
    docs = spark.range(1_000).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"))
    one = sharding.deal_to_shards(docs, ["doc_id"], 7).collect()
    two = sharding.deal_to_shards(docs.orderBy(F.desc("doc_id")).repartition(5), ["doc_id"], 7).collect()
    assert sorted(one) == sorted(two)
    slots = {shard: sorted(row.slot for row in rows) for shard, rows in groupby(sorted(one, key=lambda row: row.shard), key=lambda row: row.shard)}
    assert sorted(slots) == list(range(7)) and all(own == list(range(len(own))) for own in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    # The order says nothing about the ids: neighbours in a shard are far apart.
    first = [row.doc_id for row in sorted(one, key=lambda row: row.slot) if row.shard == 0]
    assert sum(abs(a - b) for a, b in zip(first, first[1:])) / len(first) > 200


def test_row_in_a_slot_is_computed_without_the_rows(spark):
    dealt = sharding.deal_to_shards(spark.range(501).withColumnRenamed("id", "doc_id"), ["doc_id"], 4, seed=9)
    found = dealt.select("row_number", sharding.row_in_slot(F.col("shard"), F.col("slot"), 501, 4, seed=9).alias("computed")).collect()
    assert len(found) == 501 and all(row.row_number == row.computed for row in found)


def test_written_shards_hold_their_slots_in_order(spark, tmp_out):
    sharding.write_shards(sharding.deal_to_shards(spark.range(300).withColumnRenamed("id", "doc_id"), ["doc_id"], 3), tmp_out + "/shards")
    read = spark.read.parquet(tmp_out + "/shards").select("shard", "slot", F.col("_metadata.file_name").alias("file"), F.monotonically_increasing_id().alias("at"))
    for shard in range(3):
        rows = sorted(read.where(F.col("shard") == shard).collect(), key=lambda row: (row.file, row.at))
        assert [row.slot for row in rows] == list(range(100))


def test_sharding_odd_documents(spark, odd_documents, no_documents):
    clashing = odd_documents.withColumns({"slot": F.lit("x"), "part": F.lit(1), "number": F.lit(2)})
    dealt = sharding.deal_to_shards(clashing, ["doc_id", "text"], 4)
    rows = dealt.collect()
    assert sorted(dealt.columns) == sorted([*clashing.columns, "row_number", "shard"]) and len(rows) == odd_documents.count()
    assert sorted(row.slot * 4 + row.shard for row in rows) == list(range(len(rows)))
    assert sharding.deal_to_shards(no_documents, ["doc_id"], 4).count() == 0


def test_dealt_documents_carry_size_and_checksum(spark, tmp_out):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "é"), (3, "é"), (4, "word")], "doc_id long, text string")
    docs.write.parquet(tmp_out + "/documents.parquet")
    rows = document_jobs.sharded_documents(spark, tmp_out).collect()
    expected = [(doc_id, len(text.encode()) + 1, zlib.crc32(text.encode())) for doc_id, text in [(1, ""), (2, ""), (3, "é"), (3, "é"), (4, "word")]]
    assert sorted((row.doc_id, row.size, row.text_crc32) for row in rows) == expected
    assert sorted((row.shard, row.slot) for row in rows) == [(k, 0) for k in range(5)] and {(row.law, row.grown_shard) for row in rows} == {("rows", None)}


# Spelling variants


def _near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def _plain_groups(texts, min_letters=5, min_count=3, times=2):
    found = Counter(word for text in texts for word in re.findall("[A-Za-zÀ-ÿ]+", (text or "").translate(LOWER)))
    words = {word: n for word, n in found.items() if len(word) >= min_letters and n >= min_count}
    near = {word: [other for other in words if _near(word, other)] for word in words}
    forms = {}
    for word, n in words.items():
        best = min(near[word], key=lambda other: (-words[other], other), default=None)
        forms[word] = best if best and words[best] >= times * n else None

    def root(word):
        return root(forms[word]) if forms[word] else word

    return sorted((word, forms[word] or "", root(word), n, len(near[word]), words.get(forms[word]) or 0) for word, n in words.items())


def _grouped(docs, **options):
    return sorted((row.word, row.form or "", row.root, row.n, row.n_near, row.form_n or 0) for row in spelling_variants.group_spellings(docs, **options).collect())


def _misspelt_texts(rng: random.Random) -> list[str]:
    """Texts of made-up words, some with an edit, whose frequencies fall off fast."""
    base = ["".join(rng.choices("abcé", k=rng.randint(4, 7))) for _ in range(60)] + ["aaaaaa", "Éaaaaa", "x" * 300]

    def edited(word):
        at = rng.randrange(len(word))
        return word[:at] + rng.choice(["", rng.choice("abcé"), word[at] + rng.choice("abcé")]) + word[at + 1 :]

    return [" ".join(edited(word) if rng.random() < 0.2 else word for word in rng.choices(base, [1 / (k + 1) for k in range(len(base))], k=80)) for _ in range(60)]


@pytest.mark.parametrize("options", [{}, {"filter_bytes": 1}])
def test_spellings_match_a_comparison_of_all_words(spark, options):
    texts = _misspelt_texts(random.Random(8)) + [None, "", "ABCab abcab abcab"]
    docs = spark.createDataFrame([(text,) for text in texts], "text string")
    assert _grouped(docs, **options) == _plain_groups(texts)


def test_chains_of_spellings_end_at_their_root(spark):
    chain = ["aaaaab", "aaaabb", "aaabbb", "aabbbb", "abbbbb", "bbbbbb"]
    texts = [" ".join([word] * 3 * 2**k) for k, word in enumerate(chain)]
    rows = spelling_variants.group_spellings(spark.createDataFrame([(text,) for text in texts], "text string")).collect()
    assert {row.word: row.form for row in rows} == dict(zip(chain, [*chain[1:], None])) and {row.root for row in rows} == {"bbbbbb"}


def test_large_filters_are_dealt_to_turns():
    turns = spelling_variants._turns({5: 3 * spelling_variants.SEGMENT + 1, 6: 10, 9: spelling_variants.SEGMENT}, 16 * spelling_variants.SEGMENT)
    assert turns == [{5: (0, 2)}, {5: (2, 4), 6: (0, 1)}, {9: (0, 1)}]


def test_spellings_of_odd_documents(odd_documents, no_documents, odd_texts):
    assert _grouped(odd_documents, min_letters=1, min_count=1) == _plain_groups(odd_texts, 1, 1)
    assert spelling_variants.group_spellings(no_documents).count() == 0


# Source divergence


def _plain_divergence(rows, least=3, most=200):
    """As defined, in whole numbers of any size."""
    docs = [(lang or "", source or "", re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", (text or "").translate(LOWER))) for lang, source, text in rows]
    out = []
    for lang in {lang for lang, _, _ in docs}:
        own = [(source, terms) for other, source, terms in docs if other == lang]
        spread = Counter(term for _, terms in own for term in set(terms))
        kept = [term for term, n in spread.items() if n >= least]
        counts = {source: Counter() for source, _ in own}
        for source, terms in own:
            counts[source].update(terms)
        whole = sum(counts.values(), Counter())

        def shares(group):
            total = sum(group[term] for term in kept)
            return {term: 1 + 10**9 * (group[term] + 1) // (total + len(kept)) for term in kept}

        share, all_shares = {source: shares(group) for source, group in counts.items()}, shares(whole)
        for source, p in share.items():
            pairs = [(-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), other) for other, q in share.items() if other != source]
            terms = [(-((p[t] - all_shares[t]) ** 2 // all_shares[t]), t) for t in kept if counts[source][t] and p[t] > all_shares[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:most])):
                out += [(lang, source, part, item, -less, k + 1) for k, (less, item) in enumerate(ranked)]
    return sorted(out)


def test_divergence_matches_whole_numbers(spark, monkeypatch):
    rng = random.Random(10)
    words = [f"{a}{b}" for a in "abcdeé中" for b in "abcdefgh"]
    rows = [(lang, source, " ".join(rng.choices(words, [1 / (1 + (k * step) % 56) for k in range(56)], k=rng.randint(0, 60))))
            for lang, source, step in [("en", "one", 1), ("en", "two", 3), ("en", "three", 5), ("de", "one", 1), ("de", None, 9), ("", "x", 11)] * 12]
    rows += [("en", "silent", None), (None, "x", "Aa aa AA"), ("fr", "rare", "only once"), ("fr", "other", "")]
    docs = spark.createDataFrame(rows, "lang string, source string, text string")
    expected = _plain_divergence(rows, most=7)
    assert sorted(map(tuple, source_divergence.compare_sources(docs, terms=7).collect())) == expected
    monkeypatch.setattr(source_divergence, "BLOCK", 16)
    assert sorted(map(tuple, source_divergence.compare_sources(docs, terms=7).collect())) == expected


def test_shares_stay_exact_for_counts_beyond_32_bits(spark):
    import numpy as np

    counts, total = [0, 1, 10**6, 10**12, 7 * 10**14], 8 * 10**14
    expected = [1 + 10**9 * (n + 1) // total for n in counts]
    assert source_divergence._shares(np.array(counts), total).tolist() == expected
    rows = spark.createDataFrame([(n,) for n in counts], "n long").select(source_divergence.share(F.col("n"), F.lit(total - 5), F.lit(5))).collect()
    assert [row[0] for row in rows] == expected


def test_divergence_of_odd_documents(odd_documents, no_documents, odd_texts):
    docs = odd_documents.withColumns({"lang": F.lit("en"), "source": F.when(F.col("doc_id") % 2 == 0, "even"), "value": F.lit(1), "id": F.lit(2)})
    rows = [("en", row.source, row.text) for row in docs.select("source", "text").collect()]
    assert sorted(map(tuple, source_divergence.compare_sources(docs, 1).collect())) == _plain_divergence(rows, 1)
    assert source_divergence.compare_sources(docs.where("false")).count() == 0
