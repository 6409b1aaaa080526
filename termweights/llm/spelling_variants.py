"""Group the spellings of a word: each points to a far more frequent word one edit away.

All words one replaced or deleted letter away from a word are generated and
looked up in Bloom filters of the vocabulary, one for each length, that every
worker holds. Only the few edits found there are joined with the vocabulary,
which removes the filters' errors. An inserted letter is the longer word's
deleted one, so every close pair is generated once.

A word's hash is the exclusive or of one value for each letter and position,
so the hash of an edited word takes one step from that of the word. A filter
keeps all bits of a word in one 64-bit block (Putze, Sanders and Singler, 2007).
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweights.llm.storage import bound_batches, stored

#: A word is a run of letters of the Latin-1 range.
WORD = re.compile("[A-Za-zÀ-ÿ]+")
COUNTED_AT_ONCE = 250_000
WORDS_A_BLOCK = 4
#: Blocks that are packed into one row of a filter.
SEGMENT = 1 << 15
LETTERS_AT_ONCE = 1 << 16
WORDS_A_TASK = 20_000


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: Counter[str] = Counter()
    for batch in batches:
        for text in batch["text"]:
            counts.update(WORD.findall((text or "").encode("utf-8", "replace").lower().decode()))
            if len(counts) >= COUNTED_AT_ONCE:
                yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})
                counts.clear()
    if counts:
        yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})


def count_words(docs: DataFrame, min_letters: int, min_count: int) -> DataFrame:
    """`(word, n)`: words of at least `min_letters` letters that occur at least `min_count` times, A-Z in lower case."""
    counted = docs.select("text").mapInPandas(_count_words, "word string, n long").where(F.char_length("word") >= min_letters)
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _values(letters: np.ndarray, positions: np.ndarray | int) -> np.ndarray:
    """A well-spread 64-bit value for every letter at its position."""
    x = (np.asarray(positions).astype(np.uint64) << np.uint64(21)) + letters.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for multiplier in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(multiplier)
    return x ^ (x >> np.uint64(31))


def _letters(words: list[str]) -> np.ndarray:
    """The code points of words of one length, a row for each."""
    return np.array(words).view(np.uint32).reshape(len(words), -1)


def _words(letters: np.ndarray) -> list[str]:
    return np.ascontiguousarray(letters).view(f"U{letters.shape[1]}").ravel().tolist()


def _places(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of each hash and the four bits it has there."""
    bits = np.zeros(hashes.shape, np.uint64)
    for shift in (0, 6, 12, 18):
        bits |= np.uint64(1) << (hashes >> np.uint64(shift) & np.uint64(63))
    return ((hashes >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64), bits


@dataclass
class Filter:
    """A stretch of the blocks of one length's filter."""

    blocks: int
    first: int
    bits: np.ndarray

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        """False for hashes of no word, or of words outside the stretch; seldom true for others."""
        at, bits = _places(hashes, self.blocks)
        found = (self.bits.take(at - self.first, mode="clip") & bits) == bits
        return found if len(self.bits) == self.blocks else found & (at >= self.first) & (at < self.first + len(self.bits))


def _filter_rows(words: DataFrame, blocks: dict[int, int]) -> DataFrame:
    """`(length, segment, bits)`: the filters of all lengths, SEGMENT blocks to a row."""

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, own in batch["word"].groupby(batch["word"].str.len()):
                letters = _letters(own.tolist())
                at, bits = _places(np.bitwise_xor.reduce(_values(letters, np.arange(length)), axis=1), blocks[length])
                yield pd.DataFrame({"length": length, "block": at, "bits": bits.view(np.int64)})

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        length, segment = int(rows["length"].iloc[0]), int(rows["segment"].iloc[0])
        packed = np.zeros(min(SEGMENT, blocks[length] - segment * SEGMENT), np.int64)
        packed[rows["block"].to_numpy() - segment * SEGMENT] = rows["bits"]
        return pd.DataFrame([(length, segment, packed.tobytes())], columns=["length", "segment", "bits"])

    marked = words.select("word").mapInPandas(mark, "length int, block long, bits long").groupBy("length", "block").agg(F.bit_or("bits").alias("bits"))
    segments = marked.withColumn("segment", F.call_function("div", F.col("block"), F.lit(SEGMENT)))
    return segments.groupBy("length", "segment").applyInPandas(pack, "length int, segment long, bits binary")


def _turns(blocks: dict[int, int], filter_bytes: int) -> list[dict[int, tuple[int, int]]]:
    """Stretches of segments by length, dealt in order to turns that take at most `filter_bytes`, or one segment."""
    turns, used = [], filter_bytes
    for length, own in sorted(blocks.items()):
        for segment in range(-(-own // SEGMENT)):
            size = 8 * min(SEGMENT, own - segment * SEGMENT)
            if not turns or used + size > filter_bytes:
                turns.append({})
                used = 0
            turns[-1][length] = (turns[-1].get(length, (segment,))[0], segment + 1)
            used += size
    return turns


def _edits(letters: np.ndarray, alphabet: np.ndarray, same: Filter | None, shorter: Filter | None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of `letters` and their edited words that the filters hold; of two words that replace a letter only the smaller one's edit counts."""
    length = letters.shape[1]
    values = _values(letters, np.arange(length))
    whole = np.bitwise_xor.reduce(values, axis=1)
    if same:
        for i in range(length):
            hashes = (whole ^ values[:, i])[:, None] ^ _values(alphabet, i)
            row, k = np.nonzero(same.holds(hashes) & (alphabet > letters[:, i, None]))
            if len(row):
                edited = letters[row]
                edited[:, i] = alphabet[k]
                yield row, edited
    if shorter and length > 1:
        # Letters after the deleted one move up by one position.
        moved = np.zeros_like(values)
        moved[:, :-1] = np.bitwise_xor.accumulate(_values(letters[:, :0:-1], np.arange(length - 2, -1, -1)), axis=1)[:, ::-1]
        kept = np.zeros_like(values)
        kept[:, 1:] = np.bitwise_xor.accumulate(values[:, :-1], axis=1)
        found = shorter.holds(kept ^ moved)
        found[:, 1:] &= letters[:, 1:] != letters[:, :-1]  # deleting either of two equal neighbours gives one word
        for i in np.flatnonzero(found.any(axis=0)):
            row = np.flatnonzero(found[:, i])
            yield row, np.delete(letters[row], i, axis=1)


def close_words(words: DataFrame, filter_bytes: int = 64 << 20) -> DataFrame:
    """`(word, n, near, near_n)`: pairs of `words (word, n)` that differ by one inserted, deleted or replaced letter, each pair once.

    Workers hold at most `filter_bytes` of filters at a time; those of a
    larger vocabulary go out in turns.
    """
    sizes = words.groupBy(F.char_length("word").alias("length")).agg(F.count(F.lit(1)).alias("n")).collect()
    blocks = {row.length: row.n // WORDS_A_BLOCK + 1 for row in sizes}
    letters = words.select(F.explode(F.split("word", "")).alias("letter")).where("letter != ''").distinct()
    alphabet = np.array(sorted(ord(row.letter) for row in letters.collect()), np.uint32)
    filters = stored(_filter_rows(words, blocks), "word-filters")
    dealt = words.repartition(1 + sum(row.n for row in sizes) // WORDS_A_TASK)
    near = words.select("word", "n", F.col("word").alias("near")).where("false")
    for turn in _turns(blocks, filter_bytes):
        near = near.unionByName(_candidates(dealt, alphabet, _sent(filters, blocks, turn)))
    return near.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near").select("word", "n", "near", "near_n")


def _sent(filters: DataFrame, blocks: dict[int, int], turn: dict[int, tuple[int, int]]):
    """The filters of a turn, broadcast; segments without a word are zeros."""
    out = {length: Filter(blocks[length], first * SEGMENT, np.zeros(min(end * SEGMENT, blocks[length]) - first * SEGMENT, np.uint64)) for length, (first, end) in turn.items()}
    low, high = min(turn), max(turn)
    key, ends = F.struct("length", "segment"), [F.struct(F.lit(k), F.lit(v).cast("long")) for k, v in ((low, turn[low][0]), (high, turn[high][1] - 1))]
    for row in filters.where(key.between(*ends)).collect():
        own = out[row.length]
        bits = np.frombuffer(row.bits, np.uint64)
        own.bits[row.segment * SEGMENT - own.first :][: len(bits)] = bits
    return filters.sparkSession.sparkContext.broadcast(out)


def _candidates(words: DataFrame, alphabet: np.ndarray, filters) -> DataFrame:
    """`(word, n, near)`: edited words that the filters hold."""

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, own in batch.groupby(batch["word"].str.len()):
                same, shorter = filters.value.get(length), filters.value.get(length - 1)
                step = max(1, LETTERS_AT_ONCE // (length + len(alphabet)))
                for at in range(0, len(own) if same or shorter else 0, step):
                    part = own.iloc[at : at + step]
                    for row, edited in _edits(_letters(part["word"].tolist()), alphabet, same, shorter):
                        yield pd.DataFrame({"word": part["word"].to_numpy()[row], "n": part["n"].to_numpy()[row], "near": _words(edited)})

    return words.mapInPandas(probe, "word string, n long, near string")


def _roots(forms: DataFrame) -> DataFrame:
    """`(word, root)`: where the links of `forms (word, form)` end; each round doubles how far a word has followed them."""
    roots = stored(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "word-roots")
    while roots.where("moved").limit(1).count():
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(
            roots.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "word-roots"
        )
    return roots.select("word", "root")


def group_spellings(docs: DataFrame, min_letters: int = 5, min_count: int = 3, times: int = 2, filter_bytes: int = 64 << 20) -> DataFrame:
    """`(word, form, root, n, n_near, form_n)`: every word of the texts with its usual spelling.

    Words are runs of Latin-1 letters with A-Z in lower case, of at least
    `min_letters` letters and `min_count` occurrences (`n`). `n_near` other
    words are one edit away. The most frequent of them, ties going to the
    smaller, is the word's `form` if it occurs at least `times` as often as
    the word; else `form` and `form_n` are null. `root` is the end of the
    chain of forms, the word itself if it has none. Null and empty texts have
    no words; repeated rows count each time.
    """
    bound_batches(docs.sparkSession)
    words = stored(count_words(docs, min_letters, min_count), "words")
    pairs = stored(close_words(words, filter_bytes), "close-words")
    both = pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best")
    found = both.groupBy("word", "n").agg(F.count(F.lit(1)).alias("n_near"), best)
    usual = F.when(-F.col("best.less") >= times * F.col("n"), F.col("best"))
    chosen = stored(found.select("word", "n_near", usual["form"].alias("form"), (-usual["less"]).alias("form_n")), "word-forms")
    roots = _roots(chosen.where("form is not null"))
    return (
        words.join(chosen, "word", "left")
        .join(roots, "word", "left")
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
    )
