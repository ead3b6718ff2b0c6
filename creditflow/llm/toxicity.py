"""Toxicity: logistic regression over hashed word n-grams, learned with FTRL-proximal.

Features of a text are its words, the beginnings of its words (which inflected forms share), pairs
of neighbouring words and pairs with one word between them, each hashed into a fixed
table.  FTRL-proximal gives every weight its own learning rate and holds weights at zero that
the data does not support, so the few others are sent to the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditflow.llm.labels import training_rows
from creditflow.llm.words import rolling_hash, text_blocks, word_spans

SAMPLE_ROWS = 8_192  # labelled documents to learn from, at most
SLOTS = 1 << 22
BEGINNINGS = (4, 6)  # bytes
LEAST_TEXTS = 3  # features of fewer sampled texts are left out
ALPHA, BETA, L1, L2, PASSES = 3.0, 1.0, 4.0, 0.1, 5

_bytes = np.arange(256)
_letters = (_bytes >= 128) | np.isin(_bytes, np.frombuffer(b"0123456789abcdefghijklmnopqrstuvwxyz", np.uint8))
_lower = np.where((_bytes >= 65) & (_bytes <= 90), _bytes + 32, _bytes).astype(np.uint8)


def features(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Slots of all features of a block of texts, kind by kind, with the text each belongs to."""
    data = _lower[data]
    starts, ends, first = word_spans(data, offsets, ~_letters)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    words = rolling_hash(data, starts, ends)

    def slot(hashes: np.ndarray) -> np.ndarray:
        return (hashes % np.uint64(SLOTS)).astype(np.int32)

    yield slot(words), text
    for n in BEGINNINGS:
        long = ends - starts >= n
        yield slot(rolling_hash(data, starts[long], starts[long] + n) + np.uint64(n)), text[long]
    for gap in (1, 2):
        same = text[gap:] == text[:-gap]
        pairs = words[:-gap] * np.uint64(2 * gap + 1) ^ (words[gap:] >> np.uint64(7))
        yield slot(pairs[same]), text[gap:][same]


def distinct(pairs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Texts and slots of the distinct (text, slot) pairs, in order."""
    keys = np.unique(np.concatenate([text * SLOTS + slot for text, slot in pairs]))
    return keys // SLOTS, keys % SLOTS


def fit(slots: list[np.ndarray], labels: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Slots with a weight, their weights, and the constant term.  Each document is one step; the
    weight of a slot depends on the gradients it has seen."""
    seen = np.bincount(np.concatenate([[0], *slots]).astype(np.int64), minlength=SLOTS + 1) >= LEAST_TEXTS
    seen[SLOTS] = True
    slots = [i[seen[i]] for i in slots]
    z, n = np.zeros(SLOTS + 1), np.zeros(SLOTS + 1)  # the last slot is the constant term

    def weights(i: np.ndarray) -> np.ndarray:
        pull = np.sign(z[i]) * L1 * (i != SLOTS)
        return np.where(np.abs(z[i]) <= np.abs(pull), 0.0, -(z[i] - pull) / ((BETA + np.sqrt(n[i])) / ALPHA + L2))

    order = np.random.default_rng(7)
    for _ in range(PASSES):
        for k in order.permutation(len(labels)):
            i = slots[k]
            w = weights(i)
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - labels[k]
            z[i] += g - (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / ALPHA * w
            n[i] += g * g
    w = weights(np.arange(SLOTS + 1))
    used = np.flatnonzero(w[:-1]).astype(np.int32)
    return used, w[used], float(w[-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic",
                 rows: int = SAMPLE_ROWS) -> tuple[np.ndarray, np.ndarray, float]:
    """Learn from at most ``rows`` labelled documents that are not held out; only their feature slots
    reach the driver."""

    @F.arrow_udf("binary")
    def distinct_slots(texts: pa.Array) -> pa.Array:
        out = []
        for row, end, data, offsets in text_blocks(texts):
            text, slot = distinct([(text, slot) for slot, text in features(data, offsets)])
            cuts = np.searchsorted(text, np.arange(end - row + 1))
            out += [slot[a:b].astype(np.int32).tobytes() for a, b in zip(cuts, cuts[1:])]
        return pa.array(out, pa.binary())

    sample = (training_rows(docs, labels, label, rows)
              .select("doc_id", distinct_slots(F.col("text").cast("binary")).alias("slots"), "label").toArrow()
              .sort_by("doc_id"))
    slots = [np.append(np.frombuffer(s.as_py(), np.int32), np.int32(SLOTS)) for s in sample["slots"]]
    return fit(slots, sample["label"].to_numpy())


def toxicity_score(text: Column, model: tuple[np.ndarray, np.ndarray, float]) -> Column:
    """Probability that a text is toxic; texts without words get that of the constant term."""
    used, weights, constant = model

    @F.arrow_udf("double")
    def of_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = np.zeros(SLOTS, np.float32)
        table[used] = weights
        for batch in batches:
            scores = [np.zeros(0)]
            for row, end, data, offsets in text_blocks(batch):
                weighted = ((of, slot, table[slot] != 0) for slot, of in features(data, offsets))
                of, slot = distinct([(of[hit], slot[hit]) for of, slot, hit in weighted])
                scores.append(constant + np.bincount(of, table[slot], end - row))
            yield pa.array(1 / (1 + np.exp(-np.concatenate(scores))))

    return of_batches(text.cast("binary"))
