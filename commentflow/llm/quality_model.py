"""A quality classifier: gradient-boosted trees over statistics of the whole text.

Trees are grown level by level on histograms of binned features. All trees have
the same depth, so the forest is three plain arrays and a batch of documents walks
through all trees at once.

Training uses at most ``max_rows`` labelled rows, chosen by hash. Defined results:
a null or empty text has all statistics 0 and gets the score of that; rows of
labels without doc_id or label are ignored, and of repeated ones the highest label
counts; without any usable label every score is 0.5; repeated rows score alike.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commentflow.llm.words import row_chunks, text_buffers, words_of

MAX_ROWS = 20_000

# Byte classes: 0 other ASCII marks, 1 space, 2 line feed, 3 a-z, 4 A-Z, 5 0-9,
# 6 bytes beyond ASCII, 7 full stop and comma, 8 # * $ % & | < >, 9 exclamation mark.
_CLASS = np.zeros(256, np.int64)
_CLASS[[9, 11, 12, 13, 32]] = 1
_CLASS[10] = 2
_CLASS[97:123] = 3
_CLASS[65:91] = 4
_CLASS[48:58] = 5
_CLASS[128:] = 6
_CLASS[[44, 46]] = 7
_CLASS[[ord(c) for c in "#*$%&|<>"]] = 8
_CLASS[33] = 9
_CLASSES = 10


def text_features(column: pa.Array) -> np.ndarray:
    """One row of statistics per text; every byte and word counts."""
    data, offsets = text_buffers(column)
    n = len(column)
    classes = np.zeros((n, _CLASSES))
    for first, last in row_chunks(offsets):
        size = np.diff(offsets[first : last + 1])
        part = data[offsets[first] : offsets[last]]
        code = np.repeat(np.arange(last - first) * _CLASSES, size) + _CLASS[part]
        counts = np.bincount(code, minlength=(last - first) * _CLASSES)
        classes[first:last] = counts.reshape(-1, _CLASSES)
    total = np.maximum(np.diff(offsets), 1)[:, None]
    word = np.zeros((n, 6))
    for words in words_of(column):
        rows = slice(words.first_row, words.first_row + words.n_rows)
        count = np.diff(words.bounds)
        length = words.end - words.start
        many = np.maximum(count, 1)
        next_same = np.zeros(len(length), bool)
        next_same[1:] = (words.hash[1:] == words.hash[:-1]) & (words.row[1:] == words.row[:-1])
        distinct = [
            len(np.unique(words.hash[a:b])) for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True)
        ]
        sums = [np.bincount(words.row, w, words.n_rows) for w in (length, length.astype(float) ** 2, next_same)]
        mean = sums[0] / many
        spread = np.sqrt(np.maximum(sums[1] / many - mean**2, 0))
        word[rows] = np.stack(
            [np.log1p(count), mean, spread, sums[2] / many, distinct / many, np.array(distinct) / np.sqrt(many)], 1
        )
    return np.hstack([classes / total, word])


@dataclass
class Forest:
    """Complete trees: ``feature`` and ``cut`` per inner node, ``leaf`` values, and a start."""

    feature: np.ndarray
    cut: np.ndarray
    leaf: np.ndarray
    start: float

    def margin(self, x: np.ndarray) -> np.ndarray:
        trees, inner = self.feature.shape
        tree = np.arange(trees)
        node = np.zeros((len(x), trees), np.int64)
        row = np.arange(len(x))[:, None]
        for _ in range(inner.bit_length()):
            node = 2 * node + 1 + (x[row, self.feature[tree, node]] > self.cut[tree, node])
        return self.start + self.leaf[tree, node - inner].sum(axis=1)

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(x), -30, 30)))


def grow_forest(
    x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 64, rate: float = 0.15
) -> Forest:
    """Boost ``trees`` trees on the logistic loss of labels ``y`` (0 or 1)."""
    inner = 2**depth - 1
    if not len(y) or y.min() == y.max():
        none = np.zeros((0, inner))
        start = 0.0 if not len(y) else float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
        return Forest(none.astype(np.int64), none, np.zeros((0, inner + 1)), start)
    edges = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0).T
    binned = np.stack([np.searchsorted(e, x[:, j]) for j, e in enumerate(edges)])
    start = float(np.log(y.mean() / (1 - y.mean())))
    margin = np.full(len(y), start)
    features, cuts = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    leaves = np.zeros((trees, inner + 1))
    for t in range(trees):
        p = 1 / (1 + np.exp(-margin))
        slope, curve = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)  # within the level
        for level in range(depth):
            n = 2**level
            sums = np.zeros((2, len(edges), n, bins))
            for j, b in enumerate(binned):
                for i, weight in enumerate((slope, curve)):
                    sums[i, j] = np.bincount(node * bins + b, weight, n * bins).reshape(n, bins)
            left = sums.cumsum(axis=3)[..., :-1]
            whole = sums.sum(axis=3, keepdims=True)
            gain = sum(g**2 / (h + 1) for g, h in (left, whole - left)) - whole[0] ** 2 / (whole[1] + 1)
            gain[(left[1] < 1) | ((whole - left)[1] < 1)] = 0
            best = gain.transpose(1, 0, 2).reshape(n, -1)
            at = best.argmax(axis=1)
            feature, edge = at // (bins - 1), at % (bins - 1)
            splits = best[np.arange(n), at] > 1e-6
            place = slice(n - 1, 2 * n - 1)
            features[t, place] = feature
            cuts[t, place] = np.where(splits, edges[feature, edge], np.inf)
            node = 2 * node + (splits[node] & (binned[feature[node], np.arange(len(y))] > edge[node]))
        g, h = (np.bincount(node, w, inner + 1) for w in (slope, curve))
        leaves[t] = rate * g / (h + 1)
        margin += leaves[t][node]
    return Forest(features, cuts, leaves, start)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int = MAX_ROWS) -> DataFrame:
    """text and y of at most ``max_rows`` labelled documents, chosen by the hash of their id."""
    chosen = (
        labels.select(F.col("doc_id").cast("long").alias("_id"), F.col(label).cast("int").alias("y"))
        .dropna()
        .groupBy("_id")
        .agg(F.max("y").alias("y"))
        .orderBy(F.xxhash64("_id"), "_id")
        .limit(max_rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).select("text", "y")


def train_quality_model(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS) -> Forest:
    """Fit the trees on ``labels`` (doc_id, quality)."""
    features = F.arrow_udf(
        lambda text: pa.array(list(text_features(text)), pa.list_(pa.float64())), "array<double>"
    )
    rows = labelled_sample(docs, labels, "quality", max_rows).select("y", features("text").alias("x")).toPandas()
    rows = rows.assign(key=rows.x.map(tuple)).sort_values(["key", "y"])  # any row order gives the same trees
    x = np.array(rows.x.tolist()).reshape(len(rows), -1 if len(rows) else 1)
    return grow_forest(x, rows.y.to_numpy(float))


def quality_score(model: Forest, text: str = "text") -> Column:
    """The score, 0 to 1, of a text column; higher means likelier good."""
    return F.arrow_udf(lambda column: pa.array(model.score(text_features(column))), "double")(text)
