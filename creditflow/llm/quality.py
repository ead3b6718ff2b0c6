"""Document quality: histogram gradient-boosted trees over statistics of the text.

Statistics are numbers per text (shares of characters, word lengths, repetition).  Trees are grown
on quantile bins, all of one depth, and kept as flat arrays: node ``k`` has the children ``2k + 1`` and
``2k + 2``, so a whole batch walks down all trees with a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditflow.llm.labels import training_rows

SAMPLE_ROWS = 20_000  # labelled documents to learn from, at most
BINS, DEPTH, TREES, RATE = 64, 4, 120, 0.1
PUNCTUATION = list(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")


def statistics(text: bytes | None) -> np.ndarray:
    """Statistics of one UTF-8 text; all 0 for an empty or null one."""
    data = text or b""
    words = data.split()
    if not words:
        return np.zeros(len(PUNCTUATION) + 14)
    count = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    lines = data.splitlines()
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    n = len(words)
    return np.concatenate([count[PUNCTUATION] / len(data), [
        count[65:91].sum() / len(data), count[97:123].sum() / len(data), count[48:58].sum() / len(data),
        count[128:].sum() / len(data), count[32] / len(data), count[:32].sum() / len(data),
        np.log(n), lengths.mean(), lengths.std(), lengths.max(),
        len(set(words)) / n, len(set(zip(words, words[1:]))) / n,
        len(set(lines)) / len(lines), n / len(lines)]])


@dataclass(frozen=True)
class Forest:
    """Boosted trees of one depth as arrays with one row per tree."""

    start: float
    feature: np.ndarray    # inner nodes
    threshold: np.ndarray  # larger values go to the second child
    value: np.ndarray      # leaves

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        node = np.zeros((len(x), len(self.feature)), np.int64)
        tree, row = np.arange(len(self.feature)), np.arange(len(x))[:, None]
        for _ in range(DEPTH):
            node = 2 * node + 1 + (x[row, self.feature[tree, node]] > self.threshold[tree, node])
        return 1 / (1 + np.exp(-self.start - self.value[tree, node - (2**DEPTH - 1)].sum(axis=1)))


def grow(x: np.ndarray, y: np.ndarray) -> Forest:
    """Fit trees to binary labels with logistic loss.  Without rows every score is 0.5."""
    rows, columns = x.shape
    inner = 2**DEPTH - 1
    feature, threshold = np.zeros((TREES, inner), np.int64), np.full((TREES, inner), np.inf)
    value = np.zeros((TREES, inner + 1))
    if not rows:
        return Forest(0.0, feature, threshold, value)
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in x.T]
    bins = np.stack([np.searchsorted(c, v) for c, v in zip(cuts, x.T)])
    mean = np.clip(y.mean(), 0.01, 0.99)
    start = float(np.log(mean / (1 - mean)))
    raw = np.full(rows, start)
    for t in range(TREES):
        p = 1 / (1 + np.exp(-raw))
        slope, bend = y - p, p * (1 - p)
        node = np.zeros(rows, np.int64)
        for level in range(DEPTH):
            first, width = 2**level - 1, 2**level
            place = (node - first) * BINS
            sums = np.stack([[np.bincount(place + b, w, width * BINS).reshape(width, BINS).cumsum(axis=1)
                              for w in (slope, bend)] for b in bins])
            g, h = sums[:, 0], sums[:, 1]
            whole_g, whole_h = g[..., -1:], h[..., -1:]
            gain = g**2 / (h + 1) + (whole_g - g)**2 / (whole_h - h + 1) - whole_g**2 / (whole_h + 1)
            gain[(h < 1) | (whole_h - h < 1)] = 0
            best = gain.transpose(1, 0, 2).reshape(width, -1).argmax(axis=1)
            f, b = best // BINS, best % BINS
            split = gain[f, np.arange(width), b] > 1e-6
            feature[t, first:first + width] = f
            threshold[t, first:first + width] = [cuts[i][j] if s and j < len(cuts[i]) else np.inf for i, j, s in zip(f, b, split)]
            at = node - first
            node = 2 * node + 1 + (x[np.arange(rows), f[at]] > threshold[t, node])
        leaf = node - inner
        value[t] = RATE * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + 1)
        raw += value[t, leaf]
    return Forest(start, feature, threshold, value)


def text_statistics(text: Column) -> Column:
    """``statistics`` of a text column as an array of doubles."""

    @F.arrow_udf("array<double>")
    def of_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([statistics(t.as_py()) for t in batch], pa.list_(pa.float64()))

    return of_batches(text.cast("binary"))


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = SAMPLE_ROWS) -> Forest:
    """Learn from at most ``rows`` labelled documents that are not held out; only their statistics
    reach the driver."""
    sample = (training_rows(docs, labels, label, rows)
              .select("doc_id", text_statistics(F.col("text")).alias("x"), "label").toPandas().sort_values("doc_id"))
    x = np.stack(sample["x"].to_list()) if len(sample) else np.zeros((0, len(PUNCTUATION) + 14))
    return grow(x, sample["label"].to_numpy(float))


def quality_score(text: Column, forest: Forest) -> Column:
    """Probability that a text is of good quality."""

    @F.arrow_udf("double")
    def of_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [batch[i:i + 1000] for i in range(0, len(batch), 1000)]
            yield pa.array(np.concatenate([[], *(forest.score(np.stack([statistics(t.as_py()) for t in p])) for p in parts)]))

    return of_batches(text.cast("binary"))
