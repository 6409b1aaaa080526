"""Score texts with a log-bilinear language model trained by noise-contrastive estimation.

The model predicts a token from the two before it: their vectors, scaled by
position, add up to a prediction whose inner product with a token's own vector
is that token's score (Mnih and Teh, 2012). Training tells observed tokens
from noise, so it needs no sum over the vocabulary. For scoring, a word's
probability is that of its class times its own within the class, so only the
classes and one class's words are summed over (Goodman, 2001).

The number of words with vectors grows with the training text. The most
frequent ones are classes by themselves, the others share classes with words
about as frequent. All rarer words are classes by their endings, within which a
word's share follows its count, and words never seen share what the words seen
once suggest (Good, 1953).
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweights.llm.storage import bound_batches, stored

#: Ends every text and stands before its first word; no word holds white space.
END = b"\n"
COUNTED_AT_ONCE = 250_000
#: Classes of words without vectors, by a hash of their last two bytes.
ENDINGS = 64
ROWS_AT_ONCE = 4096


def tokens(text: str | None) -> list[bytes]:
    """The words of a text, runs without ASCII white space with A-Z in lower case, and END."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    words.append(END)
    return words


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: Counter[bytes] = Counter()
    for batch in batches:
        for text in batch["text"]:
            counts.update(tokens(text))
            if len(counts) > COUNTED_AT_ONCE:
                yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})
                counts.clear()
    yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})


def class_edges(shares: np.ndarray, singles: int, endings: int) -> np.ndarray:
    """Where classes of consecutive tokens begin and end: `singles` of one token, then some of like total share, then the endings."""
    n = len(shares) - endings
    grouped = np.cumsum(shares[singles:n])
    inner = np.zeros(0, int)
    if len(grouped):
        n_classes = int(np.ceil(np.sqrt(len(grouped))))
        inner = singles + np.searchsorted(grouped, grouped[-1] * np.arange(1, n_classes) / n_classes)
    return np.unique(np.concatenate([np.arange(min(singles, n) + 1), inner, np.arange(n, len(shares) + 1)]))


@dataclass
class Model:
    """Vectors of tokens as context, of their classes, and of tokens within classes; `edges` bound the classes."""

    edges: np.ndarray
    context: np.ndarray
    position: np.ndarray
    target: np.ndarray
    bias: np.ndarray
    own_target: np.ndarray
    own_bias: np.ndarray

    @classmethod
    def start(cls, shares: np.ndarray, size: int, singles: int = 96, endings: int = 0) -> Model:
        rng, edges = np.random.default_rng(3), class_edges(shares, singles, endings)
        small = (lambda n: (rng.standard_normal((n, size)) * 0.05).astype(np.float32))
        bias = np.log(np.add.reduceat(shares, edges[:-1])).astype(np.float32)
        return cls(edges, small(len(shares)), np.ones((2, size), np.float32), small(len(bias)), bias, small(len(shares)), np.log(shares).astype(np.float32))

    def arrays(self) -> list[np.ndarray]:
        return [self.context, self.position, self.target, self.bias, self.own_target, self.own_bias]

    def classes(self) -> np.ndarray:
        """The class of every token."""
        return np.repeat(np.arange(len(self.bias)), np.diff(self.edges))

    def predictions(self, before: np.ndarray, last: np.ndarray) -> np.ndarray:
        return self.context[before] * self.position[0] + self.context[last] * self.position[1]

    def logs(self, before: np.ndarray, last: np.ndarray, token: np.ndarray, unseen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log probabilities of tokens after pairs of tokens, and of any unseen word there, whose shares of the last classes are `unseen`."""
        n, group = len(self.context), self.classes()[token]
        pairs, pair = np.unique(before * n + last, return_inverse=True)
        total, new = np.empty(len(pairs), np.float32), np.empty(len(pairs), np.float32)
        for at in range(0, len(pairs), ROWS_AT_ONCE):
            part = pairs[at : at + ROWS_AT_ONCE]
            scores = self.predictions(part // n, part % n) @ self.target.T
            scores += self.bias
            top = scores.max(1)
            scores -= top[:, None]
            np.exp(scores, out=scores)
            summed = scores.sum(1)
            total[at : at + ROWS_AT_ONCE] = top + np.log(summed)
            new[at : at + ROWS_AT_ONCE] = np.log(np.maximum(scores[:, scores.shape[1] - len(unseen) :] @ unseen.astype(np.float32) / summed, 1e-30))
        guess = self.predictions(before, last)
        out = np.einsum("ij,ij->i", guess, self.target[group]) + self.bias[group] - total[pair]
        shared = np.flatnonzero(np.diff(self.edges)[group] > 1)
        shared = shared[np.argsort(group[shared], kind="stable")]
        ends = np.flatnonzero(np.diff(group[shared], append=-1)) + 1
        for first, end in zip([0, *ends[:-1]], ends):
            for at in range(first, end, ROWS_AT_ONCE):
                rows = shared[at : min(at + ROWS_AT_ONCE, end)]
                low, high = self.edges[group[rows[0]]], self.edges[group[rows[0]] + 1]
                scores = guess[rows] @ self.own_target[low:high].T + self.own_bias[low:high]
                top = scores.max(1)
                out[rows] += scores[np.arange(len(rows)), token[rows] - low] - top - np.log(np.exp(scores - top[:, None]).sum(1))
        return out, new[pair]


def _climb(value: np.ndarray, square: np.ndarray, rows: np.ndarray, slopes: np.ndarray, size: int, rate: float) -> None:
    """One step of Adagrad on the rows that have slopes; repeated rows add up."""
    own, place = np.unique(rows, return_inverse=True)
    columns = slopes.reshape(len(rows), -1).T
    slope = (np.stack([np.bincount(place, column, len(own)) for column in columns], 1) / size).astype(np.float32).reshape(len(own), *value.shape[1:])
    square[own] += slope**2
    value[own] += rate * slope / np.sqrt(square[own])


def train(
    model: Model, sequences: Iterator[np.ndarray], shares: np.ndarray, noise: int = 48, always: int = 96, drawn: int = 32, within: int = 3, batch: int = 16_384, rate: float = 0.1
) -> tuple[Model, np.ndarray]:
    """One pass of noise-contrastive estimation over rows of (before, last, token); also returns how often each token was seen.

    Every token's class is told from `noise` noise classes. The `always` most
    frequent ones take part with their expected number, and `drawn` samples
    stand for the others, so that few draws give steady slopes. Within its
    class, a token is told from `within` others drawn by their shares.
    """
    rng, seen, classes, edges = np.random.default_rng(5), np.zeros(len(shares), np.int64), model.classes(), model.edges
    class_shares = np.add.reduceat(shares, edges[:-1])
    order = np.argsort(-class_shares, kind="stable")
    common, others = order[:always], order[always:]
    left = class_shares[others].sum()
    ends = np.cumsum(class_shares[others]) / left if len(others) else np.zeros(0)
    drawn = drawn if len(others) else 0
    weight = np.concatenate([noise * class_shares[common], np.full(drawn, noise * left / max(drawn, 1))]).astype(np.float32)
    expected = np.log(noise * class_shares).astype(np.float32)
    several, below = np.diff(edges) > 1, np.concatenate([[0], np.cumsum(shares)])
    own_expected = np.log(within * shares / class_shares[classes]).astype(np.float32)
    context, position, target, bias, own_target, own_bias = arrays = [a.copy() for a in model.arrays()]
    squares = [np.full_like(a, 1e-8) for a in arrays]
    for rows in sequences:
        for at in range(0, len(rows), batch):
            before, last, token = rows[at : at + batch].T
            size, group = len(token), classes[token]
            np.add.at(seen, token, 1)
            a, b = context[before], context[last]
            guess = a * position[0] + b * position[1]
            places = np.searchsorted(ends, (np.arange(drawn) + rng.random()) / max(drawn, 1))
            false = np.concatenate([common, others[np.minimum(places, len(others) - 1)]])
            own = (guess * target[group]).sum(1) + bias[group] - expected[group]
            down = guess @ target[false].T
            down += bias[false] - expected[false]
            up = 1 / (1 + np.exp(np.clip(own, -30, 30)))
            # In place, as this array is the largest; beyond the range of exp the slope is 0.
            with np.errstate(over="ignore"):
                np.exp(np.negative(down, out=down), out=down)
            down += 1
            np.divide(-weight, down, out=down)
            pull = up[:, None] * target[group] + down @ target[false]
            told = np.concatenate([group, false]), np.concatenate([up[:, None] * guess, down.T @ guess]), np.concatenate([up, down.sum(0)])

            inside = np.flatnonzero(several[group])
            if len(inside):
                low, high = edges[group[inside]], edges[group[inside] + 1]
                drawn_at = below[low, None] + rng.random((len(inside), within)) * (below[high] - below[low])[:, None]
                wrong = np.clip(np.searchsorted(below, drawn_at, "right") - 1, low[:, None], high[:, None] - 1)
                words = np.concatenate([token[inside, None], wrong], 1)
                vectors = own_target[words]
                score = np.einsum("ij,ikj->ik", guess[inside], vectors) + own_bias[words] - own_expected[words]
                slope = -1 / (1 + np.exp(-np.clip(score, -30, 30)))
                slope[:, 0] += 1
                pull[inside] += np.einsum("ik,ikj->ij", slope, vectors)
                _climb(own_target, squares[4], words.ravel(), slope[:, :, None] * guess[inside, None], size, rate)
                _climb(own_bias, squares[5], words.ravel(), slope, size, rate)
            turn = np.stack([(pull * a).sum(0), (pull * b).sum(0)])
            _climb(context, squares[0], np.concatenate([before, last]), np.concatenate([pull * position[0], pull * position[1]]), size, rate)
            _climb(position, squares[1], np.arange(2), turn, size, rate)
            _climb(target, squares[2], told[0], told[1], size, rate)
            _climb(bias, squares[3], told[0], told[2], size, rate)
    return Model(edges, *arrays), seen


def ending(word: bytes) -> int:
    return zlib.crc32(word[-2:]) % ENDINGS


def _rows(texts: pd.Series, number: dict[bytes, int]) -> Iterator[np.ndarray]:
    """(before, last, token) for every token; words without a vector have the last numbers, by their endings."""
    n, end = len(number), number[END]
    for at in range(0, len(texts), 256):
        numbers, first = [], []
        for text in texts.iloc[at : at + 256]:
            first.append(len(numbers))
            numbers += [end, end]
            numbers += [number[word] if word in number else n + ending(word) for word in tokens(text)]
        flat, own = np.array(numbers, np.int64), np.ones(len(numbers), bool)
        own[first], own[np.array(first) + 1] = False, False
        at_token = np.flatnonzero(own)
        yield np.stack([flat[at_token - 2], flat[at_token - 1], flat[at_token]], 1)


def _parts(model: Model, seen: np.ndarray) -> Iterator[pd.DataFrame]:
    """Pieces of a task's arrays, each row times the number of tokens that it was learned from, and those numbers."""
    for i, array in enumerate(model.arrays()):
        weights = seen if len(array) == len(seen) else np.full(len(array), seen.sum())
        for at in range(0, len(array), ROWS_AT_ONCE):
            own = weights[at : at + ROWS_AT_ONCE].astype(np.float32)
            if own.any():
                values = array[at : at + ROWS_AT_ONCE].reshape(len(own), -1) * own[:, None]
                yield pd.DataFrame({"array": [i], "at": [at], "sums": [values.tobytes()], "seen": [own.tobytes()]})


def _averaged(start: Model, parts: DataFrame) -> Model:
    """The mean of the tasks' models, each row weighted by the tokens it was learned from; rows never learned stay as they started."""

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        first = rows.iloc[:1].copy()
        for name in ("sums", "seen"):
            first[name] = [sum(np.frombuffer(value, np.float32).astype(np.float64) for value in rows[name]).astype(np.float32).tobytes()]
        return first

    arrays = [array.copy() for array in start.arrays()]
    for row in parts.groupBy("array", "at").applyInPandas(add, parts.schema).collect():
        seen = np.frombuffer(row.seen, np.float32)
        learned, own = seen > 0, arrays[row.array][row["at"] : row["at"] + len(seen)]
        mean = np.frombuffer(row.sums, np.float32).reshape(len(seen), -1)[learned] / seen[learned, None]
        own[learned] = mean.reshape(own[learned].shape)
    return Model(start.edges, *arrays)


def _threshold(counts: DataFrame, most: int) -> int:
    """The lowest count that fewer than `most` words reach, among the edges of eight bins for every doubling of the count."""
    bins = counts.groupBy(F.floor(F.log2("n") * 8).alias("bin")).agg(F.count(F.lit(1)).alias("words"), F.min("n").alias("least"))
    found, least = 0, 1 << 62
    for row in bins.orderBy(F.desc("bin")).collect():
        found += row.words
        if found >= most:
            break
        least = row.least
    return least


def score_documents(docs: DataFrame, held_out: Column, modelled: int | None = None, remembered: int = 131_072, size: int = 16) -> DataFrame:
    """Every row of `docs (doc_id, text)` with its log10 probability, learned from the rows that aren't `held_out`.

    Adds `held_out`, `n_tokens`, `n_known` (tokens seen in training),
    `train_tokens`, `base_score` (add-one unigram) and `score` (the model).
    Both take all unseen words as one event. `modelled` words have vectors of
    `size` numbers, by default 4 times the square root of the training tokens;
    the counts of these, or of up to `remembered` words if that is more, go to
    every worker, and rarer words meet their counts in a join. Null and empty
    texts are one END; a null `held_out` counts as false; repeated rows are
    scored one by one.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    docs = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    learned = docs.where(~F.col("held_out")).select("text")
    counts = stored(learned.mapInPandas(_count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    n_all, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    if modelled is None:
        modelled = max(1024, int(4 * n_all**0.5))
        remembered = max(remembered, 2 * modelled)
    least = _threshold(counts, remembered)
    frequent = counts.where((F.col("n") >= least) | (F.col("word") == F.lit(END))).orderBy(F.desc("n"), "word").toPandas()
    known = dict(zip(map(bytes, frequent["word"]), frequent["n"].tolist()))
    number = {word: i for i, word in enumerate([END, *(w for w in known if w != END)][:modelled])}
    rare = counts.where((F.col("n") < least) & (F.col("word") != F.lit(END))).withColumn("ending", F.crc32(F.substring("word", -2, 2)) % ENDINGS)
    # Tokens without a vector by their endings, and how many of them are words seen once.
    rest, single = np.zeros(ENDINGS), np.zeros(ENDINGS)
    for row in rare.groupBy("ending").agg(F.sum("n").alias("n"), F.count(F.when(F.col("n") == 1, 1)).alias("once")).collect():
        rest[row.ending], single[row.ending] = row.n, row.once
    for word, n in known.items():
        if word not in number:
            rest[ending(word)] += n
            single[ending(word)] += n == 1
    # The share of unseen words in each ending.
    unseen = (single + 1) / (rest + single + 1)
    log_share = np.log10(np.maximum(1 - unseen, 1e-300) / np.maximum(rest, 1))
    shares = np.concatenate([[known.get(word, 0) + 0.5 for word in number], rest + 0.5])
    shares /= shares.sum()

    start = Model.start(shares, size, endings=ENDINGS)
    shared = spark.sparkContext.broadcast((number, start, shares))

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, model, shares = shared.value
        model, seen = train(model, (rows for batch in batches for rows in _rows(batch["text"], number)), shares)
        yield from _parts(model, seen)

    model = _averaged(start, stored(learned.mapInPandas(fit, "array int, at long, sums binary, seen binary"), "trained-models"))
    scoring = spark.sparkContext.broadcast((number, known, model))

    def score(texts: pd.Series) -> pd.DataFrame:
        number, known, model = scoring.value
        out = []
        for at in range(0, len(texts), 256):
            part = texts.iloc[at : at + 256]
            words = [word for text in part for word in tokens(text)]
            rows = np.concatenate(list(_rows(part, number)))
            logs, new = (x.astype(np.float64) / np.log(10) for x in model.logs(*rows.T, unseen))
            n = np.array([known.get(word, 0) for word in words], np.float64)
            group = rows[:, 2] - len(number)
            # Until a join finds its count, a word that isn't remembered is taken as unseen.
            seen = logs + np.where(group >= 0, log_share[group.clip(0)] + np.log10(np.maximum(n, 1)), 0)
            logs, base = np.where(n > 0, seen, np.where(group >= 0, new, logs)), np.log10(n + 1)
            ends = np.flatnonzero([word == END for word in words]) + 1
            for first, end in zip([0, *ends[:-1]], ends):
                lost = first + np.flatnonzero((n[first:end] == 0) & (group[first:end] >= 0))
                rare = [xxhash.xxh3_64_intdigest(words[i]) - (1 << 63) for i in lost]
                out.append((end - first, int((n[first:end] > 0).sum()), base[first:end].sum(), logs[first:end].sum(), rare, seen[lost] - new[lost]))
        return pd.DataFrame(out, columns=["n_tokens", "n_known", "base", "model", "rare", "gains"])

    kind = "n_tokens long, n_known long, base double, model double, rare array<long>, gains array<double>"
    read = docs.select("doc_id", "held_out", F.pandas_udf(score, kind)("text").alias("read"), F.monotonically_increasing_id().alias("row"))
    read = stored(read.select("row", "doc_id", "held_out", "read.*"), "scored-words")

    hashed = F.pandas_udf(lambda words: words.map(lambda word: xxhash.xxh3_64_intdigest(word) - (1 << 63)), "long")
    rare = rare.select(hashed("word").alias("word"), "n")
    met = read.select("row", F.explode(F.arrays_zip("rare", "gains")).alias("one")).select("row", F.col("one.rare").alias("word"), "one.gains").join(rare, "word")
    by_row = met.groupBy("row").agg(
        F.count(F.lit(1)).alias("found"), F.sum(F.log10(F.col("n") + 1)).alias("more_base"), F.sum(F.log10("n") + F.col("gains")).alias("more_model")
    )
    found, more_base, more_model = (F.coalesce(name, F.lit(0)) for name in ("found", "more_base", "more_model"))
    return read.join(by_row, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + found).alias("n_known"), F.lit(n_all).cast("long").alias("train_tokens"),
        (F.col("base") + more_base - F.col("n_tokens") * float(np.log10(n_all + distinct + 1))).alias("base_score"),
        (F.col("model") + more_model).alias("score"),
    )
