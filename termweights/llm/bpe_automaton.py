"""Byte-pair encoding by a tokenization automaton.

The merges of a byte-level vocabulary are compiled into a deterministic
automaton whose arcs are labelled with tokens and whose paths are exactly the
token sequences that the merges produce (Berglund, Martens and van der
Merwe, 2024). It starts as one state with an arc for every byte. The gadget
of a merge (a, b) then gives every state with an arc for a one for the new
token ab, and takes the arc for b from the state after a, which is first
copied if other tokens lead to it as well.

Every text has one path only, so a word is encoded by following the arcs
whose labels spell it, and decoded by writing the labels down.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweights.llm.storage import bound_batches

#: How byte-level vocabularies split a text into words before any merge; white space is what Unicode calls so.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"


def _byte_of_character() -> dict[str, int]:
    """Vocabulary files write printable bytes as themselves and the others as characters from U+0100 on, in order."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


@dataclass
class Automaton:
    """State 0 is the start; `arcs` holds a bit per state for every token that can follow another in a word."""

    labels: list[bytes]
    special: dict[str, int]
    states: np.ndarray
    columns: np.ndarray
    arcs: np.ndarray

    @classmethod
    @cache
    def compile(cls, tokenizer_file: str) -> Automaton:
        """Read a byte-level BPE vocabulary in the JSON format of the tokenizers library."""
        with open(tokenizer_file, encoding="utf-8") as file:
            content = json.load(file)
        byte_of, vocabulary = _byte_of_character(), content["model"]["vocab"]
        special = {token["content"]: token["id"] for token in content["added_tokens"]}
        labels = [b""] * (max([*vocabulary.values(), *special.values()]) + 1)
        for token, i in vocabulary.items():
            labels[i] = bytes(byte_of[c] for c in token)
        pairs = (pair.split(" ") if isinstance(pair, str) else pair for pair in content["model"]["merges"])
        merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        states, columns, arcs = _compile([i for i, label in enumerate(labels) if len(label) == 1], labels, merges)
        for text, i in special.items():
            labels[i] = text.encode()
        return cls(labels, special, states, columns, arcs)


def _compile(alphabet: list[int], labels: list[bytes], merges: list[tuple[int, int, int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    # Splitting leaves a space before visible characters only at a word's start, where every token may stand.
    inner = [i for i, label in enumerate(labels) if label and (label[0] != 0x20 or not label.decode("utf-8", "ignore").strip())]
    columns = np.full(len(labels), -1, np.int32)
    columns[inner] = np.arange(len(inner))
    states = np.zeros(len(labels), np.int32)
    leading = [1 + len(alphabet)]
    arcs = np.zeros((1024, len(inner)), np.uint8)
    arcs[0, columns[alphabet]] = 1
    for a, b, ab in merges:
        after = int(states[a])
        if leading[after] > 1 or a == b:
            new = len(leading)
            leading[after] -= 1
            leading.append(1)
            if new >> 3 == len(arcs):
                arcs = np.vstack([arcs, np.zeros_like(arcs)])
            arcs[new >> 3] |= ((arcs[after >> 3] >> (after & 7)) & 1) << (new & 7)
            states[a] = new
        if a != b:
            _copy(arcs[: (len(leading) + 7) // 8], columns, a, ab)
        if columns[b] >= 0:
            arcs[states[a] >> 3, columns[b]] &= 0xFF ^ (1 << (int(states[a]) & 7))
        if a == b:
            _copy(arcs[: (len(leading) + 7) // 8], columns, a, ab)
            states[ab] = after
        else:
            states[ab] = states[b]
        leading[states[ab]] += 1
    return states, columns, np.ascontiguousarray(arcs[: (len(leading) + 7) // 8].T)


def _copy(arcs: np.ndarray, columns: np.ndarray, a: int, ab: int) -> None:
    if columns[ab] >= 0:
        arcs[:, columns[ab]] = arcs[:, columns[a]]


class _Remembered(dict):
    """Calls `make` for a missing key and keeps the first `most` results, which hold the frequent keys; long keys aren't kept."""

    def __init__(self, make: Callable, most: int) -> None:
        super().__init__()
        self.make, self.most = make, most

    def __missing__(self, key):
        value = self.make(key)
        if len(self) < self.most and len(key) <= 64:
            self[key] = value
        return value


class _Joined(Exception):
    """White space beside a space joins it, so the text can't be cut there."""


class Encoder:
    """Encodes and decodes texts, remembering up to `most` words and as many space-separated parts of texts."""

    def __init__(self, automaton: Automaton, most: int = 500_000) -> None:
        self.labels, self.special = automaton.labels, automaton.special
        self.ids = {label: i for i, label in enumerate(automaton.labels) if label and i not in automaton.special.values()}
        #: The lengths of the labels longer than four bytes by their first four.
        self.longer: dict[bytes, set[int]] = {}
        for label in self.ids:
            if len(label) > 4:
                self.longer.setdefault(label[:4], set()).add(len(label))
        self.choices = _Remembered(self._choices, most)
        self.states, self.arcs = automaton.states.tolist(), memoryview(automaton.arcs.reshape(-1))
        #: Where the bits of each token's arcs begin.
        self.places = (automaton.columns.astype(np.int64) * automaton.arcs.shape[1]).tolist()
        self.split_words = regex.compile(WORDS).findall
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")").split
        self.written = [i.to_bytes(4, "little") for i in range(len(self.labels))]
        self.words = _Remembered(self._write_word, most // 8)
        self.parts = _Remembered(self._encode_part, most)

    def _choices(self, start: bytes) -> tuple[tuple[int, int], ...]:
        """(token, length) of the labels that may stand where up to four bytes are `start`, longest first; -1 where more bytes decide."""
        longer = ((-1, length) for length in sorted(self.longer.get(start, ()), reverse=True))
        return (*longer, *((self.ids[start[:n]], n) for n in range(len(start), 0, -1) if start[:n] in self.ids))

    def encode_word(self, word: bytes) -> list[int]:
        """The one path whose labels spell the word.

        Longer labels are tried first. Only one path leads to any place in the
        word, so the search passes each place once, even when it turns back.
        """
        if (whole := self.ids.get(word)) is not None:
            return [whole]
        find, choices, arcs, places, states = self.ids.get, self.choices, self.arcs, self.places, self.states
        size, start, state, path = len(word), 0, 0, []
        tries = iter(choices[word[:4]])
        while start < size:
            for token, length in tries:
                if token < 0:
                    token = find(word[start : start + length], -1)
                    if token < 0 or start + length > size:
                        continue
                if not start or arcs[places[token] + (state >> 3)] >> (state & 7) & 1:
                    path.append((token, start, state, tries))
                    start, state = start + length, states[token]
                    tries = iter(choices[word[start : start + 4]])
                    break
            else:
                _, start, state, tries = path.pop()
        return [step[0] for step in path]

    def _write_word(self, word: str) -> bytes:
        return b"".join([self.written[i] for i in self.encode_word(word.encode("utf-8", "replace"))])

    def _encode_words(self, text: str) -> bytes:
        return b"".join(map(self.words.__getitem__, self.split_words(text)))

    def _encode_part(self, part: str) -> bytes:
        if not part or part[0].isspace() or part[-1].isspace():
            raise _Joined
        if part.isalpha():
            return self._write_word(" " + part)
        if part[:-1].isalpha() and part[-1] in ".,":
            return self.parts[part[:-1]] + self.words[part[-1]]
        return self._encode_words(" " + part)

    def _encode_plain(self, text: str) -> bytes:
        first, *parts = text.split(" ")
        if not first or first[-1].isspace():
            return self._encode_words(text)
        try:
            return self._encode_words(first) + b"".join(map(self.parts.__getitem__, parts))
        except _Joined:
            return self._encode_words(text)

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers; special tokens in it are recognised."""
        if not any(map(text.__contains__, self.special)):
            return self._encode_plain(text)
        parts = self.split_special(text)
        return b"".join(np.array(self.special[part], "<u4").tobytes() if i % 2 else self._encode_plain(part) for i, part in enumerate(parts))

    def decode(self, ids: bytes) -> str:
        return _spelled(self.labels, ids)


def _spelled(labels: list[bytes], ids: bytes) -> str:
    return b"".join(map(labels.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def encode_documents(docs: DataFrame, tokenizer_file: str, remembered: int = 500_000) -> DataFrame:
    """Every row of `docs` with `ids` (little-endian unsigned 32-bit integers) and `n_tokens` of its whole text.

    A null text is encoded as an empty one, which has no tokens. Same-named
    columns are replaced. The file is read where the job is started; workers
    get the compiled automaton, whose size the vocabulary bounds, and each
    remembers the ids of up to `remembered` words, about 200 bytes apiece.
    """
    bound_batches(docs.sparkSession)
    encoder = _shared_encoder(docs, tokenizer_file, remembered)
    encode = F.pandas_udf(lambda texts: texts.map(lambda text: encoder().encode(text or ""), na_action=None), "binary")
    # Spark copies a deterministic function into every later one that takes its result, and so would encode again to decode.
    encode = encode.asNondeterministic()
    return docs.withColumn("ids", encode("text")).withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


def decode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Every row of `docs` with `text` written anew from the labels of `ids`; null ids give an empty text."""
    bound_batches(docs.sparkSession)
    labels = docs.sparkSession.sparkContext.broadcast(Automaton.compile(tokenizer_file).labels)
    return docs.withColumn("text", F.pandas_udf(lambda ids: ids.map(lambda x: _spelled(labels.value, x or b""), na_action=None), "string")("ids"))


_encoders: dict[str, Encoder] = {}


def _shared_encoder(docs: DataFrame, tokenizer_file: str, remembered: int) -> Callable[[], Encoder]:
    """Opens the broadcast automaton once in each Python worker."""
    automaton = Automaton.compile(tokenizer_file)
    name = hashlib.sha256(automaton.arcs.tobytes() + json.dumps([automaton.special, remembered]).encode()).hexdigest()
    shared = docs.sparkSession.sparkContext.broadcast(automaton)

    def opened() -> Encoder:
        if name not in _encoders:
            _encoders[name] = Encoder(shared.value, remembered)
        return _encoders[name]

    return opened
