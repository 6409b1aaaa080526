"""Operators on documents, each against a plain version of what it computes."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from termweights.llm import bpe_automaton, line_dedup, mixing, quality_rules, simhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _texts(df):
    return [row.text for row in df.select("text").collect()]


# Quality rules


def _plain_statistics(text):
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeated = {j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in (i, i + 1, i + 2)}
    lines, seen, copies = text.split("\n"), set(), 0
    for line in lines:
        if WORD.search(line):
            copies += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), copies, len(repeated)


def test_statistics_match_a_plain_count(odd_texts):
    made = odd_texts + ["a b c a b c", "a a a a", "x\nx\n x\nx", "# $% a|b\n# $% a|b", "b a b a b"]
    for text in made:
        assert quality_rules.text_statistics(text)[:5] == _plain_statistics(text)


def test_rules_find_a_planted_pattern_and_spare_texts_near_it():
    rng = np.random.default_rng(0)
    symbols, marks = rng.uniform(0, 0.01, 900), rng.uniform(0, 1, 900)
    bad = np.arange(900) % 9 == 0
    symbols[bad] = rng.uniform(0.5, 2, bad.sum())
    (rule,) = quality_rules.learn_rules({"symbols_per_word": symbols, "marks_per_word": marks}, bad)
    assert [c.feature for c in rule] == ["symbols_per_word"] and 0.1 < rule[0].threshold < 0.4


def test_rules_can_join_conditions_and_need_labels():
    rng = np.random.default_rng(1)
    x = {"words": rng.uniform(0, 1, 3000), "marks_per_word": rng.uniform(0, 1, 3000)}
    bad = (x["words"] > 0.7) & (x["marks_per_word"] <= 0.3)
    rules = quality_rules.learn_rules(x, bad, precision=0.9)
    hit = np.any([quality_rules._covers(rule, x, 3000) for rule in rules], axis=0)
    assert (hit & bad).sum() > 0.9 * bad.sum() and (hit & ~bad).sum() < 0.02 * 3000
    assert quality_rules.learn_rules({"words": np.zeros(0)}, np.zeros(0, bool)) == []


def test_judging_keeps_every_row_and_column(odd_documents, no_documents):
    rules = quality_rules.fit_rules(odd_documents, odd_documents.select("doc_id", F.lit(None).cast("int").alias("quality")))
    judged = quality_rules.judge_documents(odd_documents, rules)
    assert judged.count() == odd_documents.count()
    assert not any(row.kept for row in judged.collect())  # all are short or repeat themselves
    assert quality_rules.judge_documents(no_documents, rules).count() == 0


def test_learned_rules_hold_on_held_out_labels(spark, sf001):
    docs, labels = (spark.read.parquet(os.path.join(sf001, f"{name}.parquet")) for name in ("documents", "labels"))
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    rules = quality_rules.fit_rules(docs, labels.where(~held_out))
    rows = quality_rules.judge_documents(docs, rules).where(~F.col("base_failed")).join(labels.where(held_out), "doc_id").collect()
    assert all(row.kept for row in rows if row.quality == 1)
    assert np.mean([not row.kept for row in rows if row.quality == 0]) > 0.9


# Shared lines


def _line_key(line):
    return line.strip(" \t\n\v\f\r").translate(LOWER)


def _without_common(texts, least):
    found = Counter(key for text in texts for key in {_line_key(line) for line in (text or "").split("\n")})
    return sorted("\n".join(line for line in (text or "").split("\n") if not _line_key(line) or found[_line_key(line)] < least) for text in texts)


@pytest.mark.parametrize("options", [{}, {"broadcast_bytes": 0, "shard_keys": 2}])
def test_common_lines_go_by_either_way(spark, options):
    rng = random.Random(2)
    texts = ["\n".join(rng.choice(["Shared line", " shared LINE\t", "x", "", "  ", f"own {rng.random()}", "Été", "été"]) for _ in range(rng.randint(0, 6))) for _ in range(60)] + [None, ""]
    docs = spark.createDataFrame([(i % 7, text) for i, text in enumerate(texts)], "doc_id long, text string")
    assert sorted(_texts(line_dedup.drop_common_lines(docs, 5, **options))) == _without_common(texts, 5)


@pytest.mark.parametrize("options", [{}, {"broadcast_bytes": 0}])
def test_common_lines_of_odd_documents(odd_documents, no_documents, odd_texts, options):
    out = line_dedup.drop_common_lines(odd_documents, 2, **options)
    assert sorted(_texts(out)) == _without_common(odd_texts, 2) and set(odd_documents.columns) < set(out.columns)
    assert line_dedup.drop_common_lines(no_documents, 2, **options).count() == 0


def test_perfect_hash_gives_every_key_its_own_slot():
    keys = np.unique(np.random.default_rng(3).integers(1, 1 << 63, 20_000).astype(np.uint64))
    made = line_dedup.PerfectHash.from_bytes(line_dedup.PerfectHash.build(keys).to_bytes())
    assert sorted(made.slots(keys)) == list(range(len(keys)))
    shard = line_dedup.Shard.build(keys[::2], np.arange(len(keys[::2])) + 1)
    assert (shard.documents(keys[::2]) == np.arange(len(keys[::2])) + 1).all() and not shard.documents(keys[1::2]).any()


# SimHash


def _plain_fingerprint(text):
    words = WORD.findall((text or "").translate(LOWER))
    hashes = [xxhash.xxh64(" ".join(words[i : i + 3]).encode(), seed=42).intdigest() for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_a_plain_count(odd_texts):
    for text in odd_texts:
        assert simhash.fingerprint(text, 3) == _plain_fingerprint(text)


@pytest.mark.parametrize("tile", [4, 2048])
def test_links_join_what_close_pairs_join(spark, tile):
    rng = random.Random(4)
    values = [rng.getrandbits(64) for _ in range(40)]
    for _ in range(160):
        values.append(rng.choice(values) ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5))))
    signed = [value - (1 << 64) if value >> 63 else value for value in values]
    parent = {value: value for value in signed}

    def root(value):
        while parent[value] != value:
            value = parent[value]
        return value

    for i, a in enumerate(values):
        for j, b in enumerate(values[:i]):
            if (a ^ b).bit_count() <= 3:
                x, y = root(signed[i]), root(signed[j])
                parent[max(x, y)] = min(x, y)
    links = simhash.close_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), 3, tile=tile)
    found = {row.node: row.component for row in simhash.connected_components(links).collect()}
    assert {v: found.get(v, v) for v in signed} == {v: root(v) for v in signed}


def test_near_duplicates_keep_one_document_each(spark, odd_documents, no_documents):
    rng = random.Random(5)
    text = " ".join(f"w{rng.randint(0, 400)}" for _ in range(3000))
    other = " ".join(f"v{rng.randint(0, 400)}" for _ in range(3000))
    docs = spark.createDataFrame([(9, text), (3, text + " end"), (4, text.upper()), (5, other), (5, other), (None, text), (1, None), (2, "")], "doc_id long, text string")
    assert {row.doc_id: row.component_id for row in simhash.near_duplicates(docs).where("doc_id is not null").collect()} == {9: 3, 3: 3, 4: 3, 5: 5, 1: 1, 2: 1}
    assert sorted(row.doc_id or 0 for row in simhash.keep_one_each(docs).collect()) == [0, 1, 3, 5]
    assert simhash.near_duplicates(odd_documents).count() == odd_documents.count()
    assert simhash.keep_one_each(odd_documents).columns == odd_documents.columns
    assert simhash.near_duplicates(no_documents).count() == simhash.keep_one_each(no_documents).count() == 0


# Mixing


def test_mixture_reaches_its_targets_and_keeps_whole_domain(spark):
    rng = random.Random(6)
    words = {"a": ["apple", "acorn", "aster"], "b": ["boat", "bell", "bread"], "c": ["cup", "cat", "cord"]}
    kinds = ["a"] * 300 + ["b"] * 150 + ["c"] * 50
    docs = spark.createDataFrame(
        [(i, " ".join(rng.choice(words[kind] + ["the", "of", f"x{rng.random()}"]) for _ in range(rng.randint(20, 60)))) for i, kind in enumerate(kinds)], "doc_id long, text string"
    )
    labelled = spark.createDataFrame([(i, kind) for i, kind in enumerate(kinds) if i % 2], "doc_id long, domain string")
    targets = {"a": 0.7, "b": 0.1, "c": 0.2}
    rows = mixing.mix(docs, labelled, targets, whole="a").collect()
    total = sum(row.rate * row.n_tokens for row in rows)
    for domain, share in targets.items():
        assert abs(sum(row.rate * row.n_tokens * row.domains[domain] for row in rows) / total - share) < 0.002
        assert all(row.rate >= 0 for row in rows)
    # Held-out documents get the right domain.
    assert np.mean([max(row.domains, key=row.domains.get) == kinds[row.doc_id] for row in rows if row.doc_id % 2 == 0]) > 0.97


def test_mixture_of_odd_documents(odd_documents, no_documents):
    labelled = odd_documents.select("doc_id", F.when(F.col("doc_id") % 2 == 0, "even").alias("domain"))
    mixed = mixing.mix(odd_documents, labelled, {"even": 1.0}, whole="even")
    assert mixed.count() == odd_documents.count() and mixing.draw(mixed).count() == odd_documents.count()
    assert mixing.mix(no_documents, labelled, {"even": 1.0}, whole="even").count() == 0
    assert {row.rate for row in mixing.mix(odd_documents, labelled.where("false"), {"even": 1.0}, whole="even").collect()} == {1.0}


# Byte-pair encoding


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_automaton_encodes_like_the_merges(tokenizer_file, odd_texts):
    from tokenizers import Tokenizer

    plain, encoder = Tokenizer.from_file(tokenizer_file), bpe_automaton.Encoder(bpe_automaton.Automaton.compile(tokenizer_file), most=500)
    rng = random.Random(7)
    pieces = ["a", "b", "e", "h", "n", "r", "s", "t", "T", " ", "  ", "\n", "\t", "'s", "'LL", "1", "½", "é", "中", "　", " ", "\x1c", "\U0001f600", "<|endoftext|>", "!", "\r\n"]
    made = ["".join(rng.choices(pieces, k=rng.randint(1, 40))) for _ in range(3000)] + [text or "" for text in odd_texts]
    for text, expected in zip(made, plain.encode_batch(made, add_special_tokens=False)):
        ids = encoder.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == expected.ids and encoder.decode(ids) == text


def test_encoding_and_decoding_odd_documents(odd_documents, no_documents, odd_texts, tokenizer_file):
    encoded = bpe_automaton.encode_documents(odd_documents, tokenizer_file)
    assert _texts(bpe_automaton.decode_documents(encoded.drop("text"), tokenizer_file)) == [text or "" for text in odd_texts]
    assert bpe_automaton.encode_documents(no_documents, tokenizer_file).count() == 0
