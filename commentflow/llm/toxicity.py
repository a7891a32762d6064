"""A toxicity classifier on a gap-weighted subsequence string kernel.

Two strings are similar when they share letter triples in order, each counted with
a weight that halves with every position it spans. An insult with characters put
in between, or inside a longer word, therefore stays similar to its plain form.

Landmarks are the letter runs that most set toxic texts apart. The space before a
word counts as its first letter, since some insults are told by how a word begins. A text is described
by the highest kernel value of its words with each landmark, relative to the
landmark's own; the Nystroem map turns these values into coordinates for a linear
support vector machine, whose margins are calibrated to probabilities. Words are
compared in full, and every word of a text counts.

Training uses at most ``max_rows`` labelled rows, chosen by hash. Defined results:
a null or empty text is like no landmark; rows of labels without doc_id or label
are ignored, and of repeated ones the highest label counts; without both labels
in the training rows all scores are 0.5; repeated rows score alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commentflow.llm.hash_index import HashIndex
from commentflow.llm.quality_model import MAX_ROWS, labelled_sample
from commentflow.llm.words import Words, words_of

DECAY = 0.5
SPAN = 6  # a triple lies within this many characters
LEAST = 0.35  # lower relative kernel values count as none
RUNS = (5, 7)  # bytes, with the space before a word
LANDMARKS = 96

# The space is 0, lower-case letters are 1 to 26, other bytes share 27 to 63.
_CODE = 27 + np.arange(256) % 37
_CODE[32] = 0
_CODE[97:123] = _CODE[65:91] = np.arange(1, 27)
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += 32


def _letters(data: np.ndarray, start: np.ndarray, end: np.ndarray):
    """(word, byte, bytes left in the word) for each word with a space put before it."""
    length = end - start + 1
    word = np.repeat(np.arange(len(start)), length)
    first = np.cumsum(length) - length
    at = np.arange(len(word)) + np.repeat(start - 1 - first, length)
    letters = data[at] if len(data) else np.zeros(0, np.uint8)
    letters[first] = 32
    return word, letters, end[word] - at


def _triples(word: np.ndarray, letters: np.ndarray, left: np.ndarray):
    """(word, triple code, weight) of all triples within the words, span by span."""
    code = _CODE[letters]
    for last in range(2, SPAN):
        fits = np.flatnonzero(left > last)
        outer = code[fits] | code[fits + last] << 12
        for middle in range(1, last):
            yield word[fits], outer | code[fits + middle] << 6, DECAY ** (last + 1)


@dataclass
class StringKernel:
    """Kernel values of words with fixed landmarks, kept for each word seen by the worker."""

    landmarks: list[bytes]
    max_words: int = 500_000
    gram: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        letters = np.frombuffer(b"".join(self.landmarks), np.uint8)
        length = np.array([len(x) for x in self.landmarks])
        word = np.repeat(np.arange(len(length)), length)
        found = list(_triples(word, letters, np.cumsum(length)[word] - np.arange(len(word))))
        codes = np.unique(np.concatenate([c for _, c, _ in found]))
        self._row = np.full(1 << 18, -1, np.int32)
        self._row[codes] = np.arange(len(codes))
        self._weights = np.zeros((len(codes), len(self.landmarks)), np.float32)
        for word, code, weight in found:
            np.add.at(self._weights, (self._row[code], word), weight)
        raw = self._weights.T @ self._weights
        self._own = np.diag(raw).copy()
        self.gram = raw / np.sqrt(np.outer(self._own, self._own))
        self._weights /= self._own
        self._forget()

    def _forget(self) -> None:
        self._seen = HashIndex()
        self._known = np.zeros(1 << 12, np.int32)  # of each word seen: its row in _values
        self._values = np.zeros((1, len(self.landmarks)), np.float32)

    def _compare(self, words: Words, new: np.ndarray) -> None:
        values, known = [self._values], np.zeros(len(new), np.int32)
        n = len(self._values)
        for low in range(0, len(new), 10_000):
            some = new[low : low + 10_000]
            total = np.zeros((len(some), len(self.landmarks)), np.float32)
            hits = []
            for word, code, weight in _triples(*_letters(words.data, words.start[some], words.end[some])):
                row = self._row[code]
                hit = np.flatnonzero(row >= 0)
                hits.append((word[hit], row[hit], np.full(len(hit), weight, np.float32)))
            word, row, weight = (np.concatenate(x) for x in zip(*hits, strict=True))
            order = np.argsort(word, kind="stable")
            word, row, weight = word[order], row[order], weight[order]
            if len(word):
                first = np.flatnonzero(np.diff(word, prepend=-1))
                total[word[first]] = np.add.reduceat(self._weights[row] * weight[:, None], first)
            total[total < LEAST] = 0
            close = np.flatnonzero(total.any(axis=1))
            known[low + close] = n + np.arange(len(close))
            n += len(close)
            values.append(np.minimum(total[close], 1))
        self._values = np.concatenate(values)
        size = self._seen.size
        while len(self._known) < size + len(new):
            self._known = np.concatenate([self._known, np.zeros_like(self._known)])
        self._known[size : size + len(new)] = known
        self._seen.add(words.hash[new])

    def describe(self, column: pa.Array) -> np.ndarray:
        """One row per text: its words' highest relative kernel value with each landmark."""
        result = np.zeros((len(column), len(self.landmarks)), np.float32)
        for words in words_of(column):
            if self._seen.size > self.max_words:
                self._forget()
            seen = self._seen.find(words.hash)
            missing = np.flatnonzero(seen < 0)
            if len(missing):
                _, first = np.unique(words.hash[missing], return_index=True)
                self._compare(words, missing[first])
                seen[missing] = self._seen.find(words.hash[missing])
            value = self._known[seen]
            close = np.flatnonzero(value)
            if len(close):
                row = words.row[close]
                first = np.flatnonzero(np.diff(row, prepend=-1))
                result[words.first_row + row[first]] = np.maximum.reduceat(self._values[value[close]], first)
        return result


@dataclass
class ToxicityModel:
    kernel: StringKernel | None
    weights: np.ndarray
    slope: float = 0.0
    level: float = 0.0

    def score(self, column: pa.Array) -> np.ndarray:
        if self.kernel is None:
            return np.full(len(column), 0.5)
        margin = self.kernel.describe(column) @ self.weights[:-1] + self.weights[-1]
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.level, -30, 30)))


def _letter_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(run, texts with it, toxic texts with it) for each batch of (text, y)."""
    for batch in batches:
        toxic = batch.column(1).to_numpy(zero_copy_only=False) > 0
        for words in words_of(batch.column(0)):
            codes, counts = [], []
            word, letters, left = _letters(words.data, words.start, words.end)
            low = _LOWER[letters]
            for size in RUNS:
                fits = left >= size
                begin = np.flatnonzero(fits)
                code = sum(low[begin + i] << np.uint64(8 * i) for i in range(size))
                row = words.row[word[fits]]
                order = np.lexsort((row, code))
                code, row = code[order], row[order]
                new = np.ones(len(code), bool)
                new[1:] = (code[1:] != code[:-1]) | (row[1:] != row[:-1])
                code, row = code[new], row[new]
                runs, first = np.unique(code, return_index=True)
                if len(runs):
                    is_toxic = toxic[words.first_row + row].astype(np.int64)
                    codes.append(runs)
                    counts.append([np.diff(first, append=len(code)), np.add.reduceat(is_toxic, first)])
            if codes:
                n, bad = np.concatenate(counts, axis=1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(codes).view(np.int64)), pa.array(n), pa.array(bad)],
                    ["run", "n", "bad"],
                )


def choose_landmarks(sample: DataFrame, how_many: int = LANDMARKS) -> list[bytes]:
    """The letter runs most over-represented in toxic texts of ``sample`` (text, y).

    A run much like a stronger one is passed over, so that one frequent insult does
    not take the places of rarer ones.
    """
    total, toxic = sample.agg(F.count("*"), F.sum("y")).first()
    if not toxic or toxic == total:
        return []
    share = F.col("n") / total
    difference = F.col("bad") / toxic - (F.col("n") - F.col("bad")) / (total - toxic)
    strength = difference / F.sqrt(share * (1.0 - share) + 1e-9)
    best = (
        sample.mapInArrow(_letter_runs, "run long, n long, bad long")
        .groupBy("run")
        .agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        .where("bad > 1")
        .orderBy(strength.desc(), "run")
        .limit(10 * how_many)
        .collect()
    )
    runs = [int(r.run).to_bytes(8, "little", signed=True).rstrip(b"\0") for r in best]
    chosen: list[int] = []
    if runs:
        alike = StringKernel(runs).gram
        for i in range(len(runs)):
            if len(chosen) < how_many and (alike[i, chosen] < 0.5).all():
                chosen.append(i)
    return [runs[i] for i in chosen]


def _fit(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Primal Newton steps for the linear SVM with squared hinge loss; last weight: bias."""
    x = np.hstack([x, np.ones((len(x), 1))])
    sign, w = 2 * y - 1, np.zeros(x.shape[1])
    active = np.ones(len(y), bool)
    for _ in range(30):
        own = x[active]
        w = np.linalg.solve(own.T @ own + ridge * np.eye(len(w)), own.T @ sign[active])
        inside = sign * (x @ w) < 1
        if (inside == active).all():
            break
        active = inside
    return w


def train_toxicity_model(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS) -> ToxicityModel:
    """Fit landmarks, support vector machine and calibration on ``labels`` (doc_id, toxic)."""
    sample = labelled_sample(docs, labels, "toxic", max_rows)
    landmarks = choose_landmarks(sample)
    if not landmarks:
        return ToxicityModel(None, np.zeros(1))
    kernel = StringKernel(landmarks)
    describe = F.arrow_udf(
        lambda text: pa.array(list(kernel.describe(text)), pa.list_(pa.float32())), "array<float>"
    )
    rows = sample.select("y", describe("text").alias("x")).toPandas()
    rows = rows.assign(key=rows.x.map(tuple)).sort_values(["key", "y"])
    x, y = np.array(rows.x.tolist(), float), rows.y.to_numpy(float)
    value, vector = np.linalg.eigh(kernel.gram.astype(float))
    nystroem = vector / np.sqrt(np.maximum(value, 0.05)) @ vector.T
    weights = _fit(x @ nystroem, y)
    weights = np.append(nystroem @ weights[:-1], weights[-1])
    margin = np.stack([x @ weights[:-1] + weights[-1], np.ones(len(y))], 1)
    # Calibration: labels slightly softened, so that a clean split stays finite.
    goal, line = np.where(y > 0, (y.sum() + 1) / (y.sum() + 2), 1 / (len(y) - y.sum() + 2)), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(margin @ line, -30, 30)))
        curve = (margin * (p * (1 - p))[:, None]).T @ margin + 1e-3 * np.eye(2)
        line += np.clip(np.linalg.solve(curve, margin.T @ (goal - p) - 1e-3 * line), -2, 2)
    return ToxicityModel(kernel, weights, *line)


def toxicity_score(model: ToxicityModel, text: str = "text") -> Column:
    """The score, 0 to 1, of a text column; higher means likelier toxic."""
    return F.arrow_udf(lambda column: pa.array(model.score(column), pa.float64()), "double")(text)
