"""Removing passages that repeat across documents.

Every run of ``window`` words is hashed (Rabin-Karp) in two independent ways.  A window is repeated in a document
if its words also start in a document with a smaller id; repeated windows that touch or
overlap merge into maximal intervals, which are removed.

Windows travel to be counted in sorted blocks of packed hashes, one per hash range,
instead of one row each.  Each block of documents first settles its own repeats: only the
document with the smallest id asks for a window, so a passage that many documents share
reaches its hash range once a block, not once a document.  The answers travel the same way,
packed for groups of documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.llm.words import SPACE_BYTES, prime_hash, rolling_hash, text_blocks, word_spans

BLOCK_WORDS = 1 << 20
GROUP_BYTES = 64 << 20  # text that one group of documents holds on average, at most


def packed(*columns: np.ndarray) -> bytes:
    """64-bit columns of one length, byte by byte position (which compresses small values).

    The first column ascends and is kept as the steps between its values, the others as what they
    exceed their least value by: ids of documents that lie together take few bytes.  Every byte
    position is compressed by itself, as each has its own distribution."""
    least = np.array([c.min() for c in columns[1:]], np.uint64)
    columns = (np.diff(columns[0], prepend=np.uint64(0)), *(c - low for c, low in zip(columns[1:], least)))
    planes = [plane.tobytes() for c in columns for plane in c.view(np.uint8).reshape(-1, 8).T]
    compress = zstandard.ZstdCompressor(level=1).compress
    return b"".join(map(compress, [least.tobytes(), *planes]))


def unpacked(data: bytes, columns: int) -> list[np.ndarray]:
    data = zstandard.ZstdDecompressor().stream_reader(data, read_across_frames=True).read()
    least = np.frombuffer(data, np.uint64, columns - 1)
    planes = np.frombuffer(data, np.uint8, offset=least.nbytes).reshape(columns, 8, -1)
    first, *others = (np.ascontiguousarray(p.T).view(np.uint64).reshape(-1) for p in planes)
    return [np.cumsum(first, dtype=np.uint64), *(c + low for c, low in zip(others, least))]


class Windows(NamedTuple):
    """All windows of some texts."""

    hashes: np.ndarray
    checks: np.ndarray  # 20 bits of a second, independent hash
    text: np.ndarray  # number of the text that a window is in
    at: np.ndarray  # word that it starts at, counted over all texts
    word_starts: np.ndarray


def windows_of(data: np.ndarray, offsets: np.ndarray, window: int) -> Windows:
    starts, ends, first = word_spans(data, offsets, SPACE_BYTES)
    values = data + np.uint8(1)  # a NUL must count too; UTF-8 has no byte 255
    words, word_checks = rolling_hash(values, starts, ends), prime_hash(values, starts, ends)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    at = np.arange(max(0, len(words) - window + 1))
    at = at[text[at] == text[at + window - 1]]
    checks = prime_hash(word_checks, at, at + window) & np.uint64(2**20 - 1)
    return Windows(rolling_hash(words, at, at + window), checks, text[at], at, starts)


def marks(hashes: np.ndarray, checks: np.ndarray) -> np.ndarray:
    """Both hashes in one number, which tells the windows of one document apart."""
    return hashes ^ (checks << np.uint64(44))


def _firsts(hashes: np.ndarray, checks: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct windows and ids by hash, check, then id, and which of them have their window's smallest id."""
    order = np.lexsort((ids, hashes))
    same = hashes[order[1:]] == hashes[order[:-1]]
    if (same & (checks[order[1:]] != checks[order[:-1]])).any():  # hardly ever, so the shorter sort comes first
        order = np.lexsort((ids, checks, hashes))
    hashes, checks, ids = hashes[order], checks[order], ids[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (checks[1:] != checks[:-1])
    distinct = new.copy()
    distinct[1:] |= ids[1:] != ids[:-1]
    return hashes[distinct], checks[distinct], ids[distinct], new[distinct]


def doc_group(ids: np.ndarray, groups: int) -> np.ndarray:
    """Group of each id; ``remove_repeats`` states the same for a column."""
    return (ids ^ (ids >> 16)) % groups


def repeated_windows(docs: DataFrame, window: int, ranges: int) -> DataFrame:
    """Packed pairs of the id of a document and the mark of a window that it repeats, by ``doc_group`` of the id."""
    width = np.uint64(-(-2**64 // ranges))

    def parts(to: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, pa.Array]:
        """Distinct values of ``to``, whose equal values are adjacent, and the packed columns of each."""
        cuts = np.flatnonzero(np.concatenate(([True], to[1:] != to[:-1], [True]))) if len(to) else np.zeros(1, int)
        return to[cuts[:-1]], pa.array([packed(*(c[a:b] for c in columns)) for a, b in zip(cuts, cuts[1:])], pa.binary())

    def by_group(ids: np.ndarray, found: np.ndarray, to: np.ndarray) -> tuple[np.ndarray, pa.Array]:
        order = np.lexsort((ids.view(np.uint64), to))
        return parts(to[order], ids[order].view(np.uint64), found[order])

    def rows(to: np.ndarray, windows: pa.Array, known: bool) -> pa.RecordBatch:
        return pa.record_batch({"range": pa.array(to.astype(np.int32)), "known": pa.array([known] * len(to), pa.bool_()),
                                "windows": windows})

    def settle(blocks: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        h, c, d, first = _firsts(*map(np.concatenate, zip(*blocks)))
        yield rows(*parts(h[first] // width, h[first], c[first], d[first].view(np.uint64)), False)
        h, c, d = h[~first], c[~first], d[~first]
        yield rows(*by_group(d, marks(h, c), d.view(np.uint64) % np.uint64(ranges)), True)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks, held = [], 0
        for batch in batches:
            doc = batch["doc_id"].to_numpy(zero_copy_only=False)
            for row, _, data, offsets in text_blocks(batch["text"]):
                w = windows_of(data, offsets, window)
                blocks.append((w.hashes, w.checks, doc[row + w.text]))
                held += len(w.hashes)
                if held >= BLOCK_WORDS:
                    yield from settle(blocks)
                    blocks, held = [], 0
        if held:
            yield from settle(blocks)

    def answer(table: pa.Table) -> pa.Table:
        asked, found = [np.zeros((3, 0), np.uint64)], [np.zeros((2, 0), np.uint64)]
        for known, windows in zip(table["known"].to_pylist(), table["windows"].to_pylist()):
            (found if known else asked).append(np.stack(unpacked(windows, 2 if known else 3)))
        h, c, d = np.concatenate(asked, axis=1)
        h, c, d, first = _firsts(h, c, d.view(np.int64))
        later = np.stack([d[~first].view(np.uint64), marks(h[~first], c[~first])])
        d, found = np.concatenate([later, *found], axis=1)
        to, repeated = by_group(d.view(np.int64), found, doc_group(d.view(np.int64), ranges))
        return pa.table({"doc_group": pa.array(to), "repeated": repeated})

    return (
        docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
        .mapInArrow(ask, "range int, known boolean, windows binary")
        .groupBy("range").applyInArrow(answer, "doc_group long, repeated binary")
    )


def remove_repeats(docs: DataFrame, window: int = 13, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Texts without the passages that a document with a smaller id has too.

    Returns per row of ``docs``: ``doc_id``, ``n_words``, ``removed`` (intervals of word numbers, end
    excluded), ``n_removed`` and ``kept_text`` (the other words, joined by one space).  Windows are
    judged on the input.  Null texts have no words; rows without an id take no part and keep
    all; rows repeating an id are not held against each other.  Two different windows are
    taken for the same only if 84 bits of two independent hashes agree, which n windows are
    expected to do n * n / 2**85 times: a dozen times in 100 TB of text.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(2 * tasks, size // GROUP_BYTES) | 1
    found = repeated_windows(docs, window, groups)

    def clean(texts: pa.Table, answers: pa.Table) -> pa.Table:
        pairs = [np.zeros((2, 0), np.uint64), *(np.stack(unpacked(a, 2)) for a in answers["repeated"].to_pylist())]
        ids, found = np.concatenate(pairs, axis=1)
        order = np.argsort(ids.view(np.int64), kind="stable")
        ids, found = ids.view(np.int64)[order], found[order]
        return pa.concat_tables(without(batch["doc_id"], batch["text"], ids, found) for batch in texts.to_batches())

    def without(doc: pa.Array, text: pa.Array, ids: np.ndarray, found: np.ndarray) -> pa.Table:
        """Texts less the windows marked in ``found``, which are sorted by the ``ids`` they belong to."""
        known = pc.fill_null(doc, 0).to_numpy()
        low, high = (np.where(doc.is_valid(), np.searchsorted(ids, known, side), 0) for side in ("left", "right"))
        n_words, spans, kept = [], [], []
        for row, end, data, offsets in text_blocks(text):
            w = windows_of(data, offsets, window)
            own = marks(w.hashes, w.checks)
            first = np.searchsorted(w.word_starts, offsets)
            bounds = np.searchsorted(w.text, np.arange(end - row + 1))
            raw = data.tobytes()
            for i in range(end - row):
                words = raw[offsets[i]:offsets[i + 1]].split()
                n_words.append(len(words))
                edges = []
                if low[row + i] < high[row + i]:
                    mine = slice(bounds[i], bounds[i + 1])
                    hit = w.at[mine][np.isin(own[mine], found[low[row + i]:high[row + i]])] - first[i]
                    steps = np.zeros(len(words) + 2, np.int64)
                    steps[hit + 1] += 1
                    steps[hit + window + 1] -= 1
                    edges = np.flatnonzero(np.diff(np.cumsum(steps) > 0)).tolist()
                spans.append([{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])])
                for a, b in zip(edges[-2::-2], edges[::-2]):
                    del words[a:b]
                kept.append(b" ".join(words))
        return pa.table({
            "doc_id": doc, "n_words": pa.array(n_words, pa.int64()),
            "removed": pa.array(spans, pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))),
            "n_removed": pa.array([sum(s["end"] - s["start"] for s in x) for x in spans], pa.int64()),
            "kept_text": pa.array(kept, pa.binary()).cast(pa.string())})

    place = F.coalesce("doc_id", F.xxhash64("text"))
    place = F.pmod(place.bitwiseXOR(F.shiftright(place, 16)), F.lit(groups)).alias("doc_group")
    return docs.groupBy(place).cogroup(found.groupBy("doc_group")).applyInArrow(
        clean, "doc_id long, n_words long, removed array<struct<start:int,end:int>>, n_removed long, kept_text string")
