"""Ranked search for texts, without random access to what is searched.

Documents are read in blocks.  In each block every query term has a list of the documents that hold
it, highest impact first.  A query reads its lists from the top, deeper each time.  What a document has
gained so far is the least it can score; adding the next impact of every list it has not been met in
gives the most.  Documents that can no longer reach the best ``k`` are left out, and reading ends once the
others have been met in, or are beyond, every list: then members, ties and scores are final.

Blocks are independent, so Spark spreads them over tasks; a task only carries each query's best
documents on, which lets later blocks end sooner.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"  # letters, digits and all characters beyond ASCII
_TERM_BYTES = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()
QUERY_TERMS = 200_000  # terms of the queries that are answered in one pass, at most
BLOCK_BYTES, BLOCK_CELLS = 64 << 20, 1 << 26  # text in a block; documents in it times terms of the longest query
LENGTH_SHARE = 90  # percent of a term's damping that depends on the document's length
FIRST_READ = 64
NO_ID = np.iinfo(np.int64).max


def terms(text: bytes) -> list[bytes]:
    """Terms of a UTF-8 text, A-Z in lower case, repeats included."""
    return text.translate(_TERM_BYTES).split()


def term_weight(documents: int, holding: int) -> int:
    """Weight of a term that ``holding`` of all ``documents`` hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def best_matches(lists: list[tuple[np.ndarray, np.ndarray]], size: int, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents (places below ``size``) that can be among the ``k`` best with at least ``least``, and their scores.

    ``lists`` has per term the documents and their impacts, highest first.  Ties with the last place
    stay in, so there can be more than ``k``."""
    score, seen = np.zeros(size, np.int64), np.zeros((len(lists), size), bool)
    read, depth, open_lists = [0] * len(lists), FIRST_READ, range(len(lists))
    left = np.array([impacts[0] for _, impacts in lists], np.int64)
    found = np.arange(size)
    while True:
        for i in open_lists:
            docs, impacts = lists[i]
            part = slice(read[i], read[i] + depth)
            score[docs[part]] += impacts[part]
            seen[i, docs[part]] = True
            read[i] = part.stop
            left[i] = impacts[part.stop] if part.stop < len(impacts) else 0
        low, unseen = score[found], ~seen[:, found]
        high = low + left @ unseen
        if len(found) > k:
            least = max(least, int(np.partition(low, -k)[-k]))
        stay = high >= least
        found, unseen = found[stay], unseen[:, stay]
        open_lists = np.flatnonzero((left > 0) & unseen.any(axis=1)).tolist()
        if not open_lists:
            return found, score[found]
        depth *= 4


class Search:
    """Answers of one task: the best ``k`` documents of each query so far."""

    def __init__(self, queries: list[list[int]], weights: list[int], documents: int, length: int, k: int):
        self.queries, self.weights = queries, np.array(weights, np.int64)
        self.documents, self.length, self.k = documents, length, k
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]

    def add(self, ids: np.ndarray, lengths: np.ndarray, docs: np.ndarray, held: np.ndarray, times: np.ndarray) -> None:
        """Search one block: ids and lengths of its documents, and document, term and frequency of each match."""
        damping = 100 - LENGTH_SHARE + LENGTH_SHARE * lengths * self.documents // max(1, self.length)
        impacts = self.weights[held] * (1_000_000_000 * times // (1000 * times + 8 * damping[docs]))
        order = np.lexsort((-impacts, held))
        docs, impacts = docs[order], impacts[order]
        cuts = np.searchsorted(held[order], np.arange(len(self.weights) + 1)).tolist()
        for q, own in enumerate(self.queries):
            lists = [(docs[cuts[t]:cuts[t + 1]], impacts[cuts[t]:cuts[t + 1]]) for t in own if cuts[t] < cuts[t + 1]]
            if not lists:
                continue
            old_ids, old_scores = self.best[q]
            least = int(old_scores[-1]) if len(old_scores) == self.k else 1
            found, scores = best_matches(lists, len(ids), self.k, least)
            all_ids, all_scores = np.concatenate([old_ids, ids[found]]), np.concatenate([old_scores, scores])
            first = np.lexsort((all_ids, -all_scores))[:self.k]
            self.best[q] = all_ids[first], all_scores[first]


def search(docs: DataFrame, queries: DataFrame, k: int = 10, doc_id: str = "doc_id", text: str = "text",
           item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``k`` highest-scoring documents of each query: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    A document scores, for each distinct term of the query that it holds, the term's weight times a
    frequency share that grows with repeats and falls with the document's length.  Only scores above 0
    count; equal scores go by ascending ``doc_id``, documents without an id last.  Null and empty texts match
    nothing.  Rows of ``docs`` that repeat an id are documents of their own; rows of ``queries`` that
    share an id are one query with the terms of all.

    Queries are answered in passes over ``docs`` of at most about ``QUERY_TERMS`` terms each.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    plain = F.translate(F.col(item_text), string.ascii_uppercase, string.ascii_lowercase)
    asked = queries.select(F.col(item_id).cast("long").alias("item_id"),
                           F.explode(F.regexp_extract_all(plain, F.lit(f"({TERM})"))).alias("term")).distinct()
    passes = -(-asked.count() // QUERY_TERMS)
    found = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for number in range(passes):
        items: dict = {}
        vocabulary: dict[bytes, int] = {}
        for item, term in asked.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).orderBy("item_id", "term").collect():
            items.setdefault(item, []).append(vocabulary.setdefault(term.encode(), len(vocabulary)))
        if items:
            found = found.union(_one_pass(texts, items, vocabulary, k))
    order = Window.partitionBy("item_id").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def _one_pass(texts: DataFrame, items: dict, vocabulary: dict[bytes, int], k: int) -> DataFrame:
    known = vocabulary.keys()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, documents, length = np.zeros(len(vocabulary), np.int64), 0, 0
        for batch in batches:
            for value in batch["text"]:
                words = terms(value.as_py() or b"")
                documents, length = documents + bool(words), length + len(words)
                holding[[vocabulary[w] for w in known & set(words)]] += 1
        some = np.flatnonzero(holding)
        yield pa.record_batch({"term": pa.array([-2, -1, *some], pa.int64()),
                               "number": pa.array([documents, length, *holding[some]], pa.int64())})

    counts = dict(texts.select("text").mapInArrow(count, "term long, number long").groupBy("term").agg(F.sum("number")).collect())
    documents, length = counts.get(-2, 0), counts.get(-1, 0)
    weights = [term_weight(documents, counts.get(t, 0)) for t in range(len(vocabulary))]
    block_docs = max(1024, BLOCK_CELLS // max(map(len, items.values())))

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Search(list(items.values()), weights, documents, length, k)
        ids, lengths, docs, held, times, size = [], [], [], [], [], 0

        def close() -> None:
            own.add(*(np.array(values, np.int64) for values in (ids, lengths, docs, held, times)))
            for values in (ids, lengths, docs, held, times):
                values.clear()

        for batch in batches:
            for doc, value in zip(batch["doc_id"].to_pylist(), batch["text"]):
                data = value.as_py() or b""
                words = terms(data)
                repeats = Counter(words)
                matches = known & repeats.keys()
                docs += [len(ids)] * len(matches)
                held += [vocabulary[w] for w in matches]
                times += [repeats[w] for w in matches]
                ids.append(NO_ID if doc is None else doc)
                lengths.append(len(words))
                size += len(data)
                if len(ids) == block_docs or size >= BLOCK_BYTES:
                    close()
                    size = 0
        close()
        for item, (best, scores) in zip(items, own.best):
            yield pa.record_batch({"item_id": pa.array([item] * len(best), pa.int64()),
                                   "doc_id": pa.array(best, mask=best == NO_ID), "score": pa.array(scores)})

    return texts.mapInArrow(answer, "item_id long, doc_id long, score long")
