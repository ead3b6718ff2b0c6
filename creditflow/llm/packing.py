"""Packing documents into training sequences of several permitted lengths.

Best fit in decreasing order: a document goes into the open sequence that it
fills most tightly.  If none has room, a new one is opened at the permitted length with
the least cost per word that the remaining documents can fill it with; at the end
every sequence shrinks to the shortest permitted length that holds its contents.

Documents are dealt into shards of a bounded number by a hash of their id, and each
shard is packed on its own.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARD = 4096  # pieces packed together; more would fill the sequences hardly better


def pack(lengths: np.ndarray, capacities: Sequence[int], cost: Callable[[int], float]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin, offset in the bin, and capacity of the bin of each item.

    No length may exceed the largest capacity.  Items are taken by falling length, then in
    the order given.
    """
    capacities = sorted(capacities)
    values, counts = np.unique(lengths, return_counts=True)
    values, left = values.tolist(), counts.tolist()
    bins, starts = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    used: list[int] = []
    by_space: dict[int, list[int]] = {}
    spaces = 0  # bit s is set if an open bin has exactly s words of space

    def fill(space: int, n: int) -> int:
        """Words that the remaining items (of at most n) can put into ``space``, largest first."""
        free, at = space, bisect_left(values, min(space, n) + 1) - 1
        while at >= 0 and free >= values[0]:
            if left[at] and values[at]:
                free -= values[at] * min(left[at], free // values[at])
            at = min(at - 1, bisect_left(values, free + 1) - 1)
        return space - free

    for item in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[item])
        left[bisect_left(values, n)] -= 1
        fitting = spaces >> n
        if fitting:
            space = n + (fitting & -fitting).bit_length() - 1
            bin_ = by_space[space].pop()
            if not by_space[space]:
                spaces ^= 1 << space
        else:
            bin_ = len(used)
            used.append(0)
            space = min((c for c in capacities if c >= n), key=lambda c: (cost(c) / max(1, n + fill(c - n, n)), c))
        bins[item], starts[item] = bin_, used[bin_]
        used[bin_] += n
        if space > n:
            by_space.setdefault(space - n, []).append(bin_)
            spaces |= 1 << (space - n)
    sizes = np.array(capacities)[np.searchsorted(capacities, used)] if used else np.empty(0, np.int64)
    return bins, starts, sizes[bins]


def sequence_cost(capacity: int) -> float:
    """Relative cost of training on one sequence: linear work per position plus
    attention, which grows with the square of the length."""
    return capacity * (1 + capacity / 32768)


def pack_documents(docs: DataFrame, capacities: Sequence[int] = (512, 1024, 2048, 4096, 8192),
                   doc_id: str = "doc_id", length: str = "length") -> DataFrame:
    """Place of every document in the training sequences.

    Returns per document, or per piece of one longer than the largest capacity:
    ``doc_id``, ``piece`` (from 0), ``piece_start`` (in the document), ``length``, ``sequence_id``,
    ``capacity`` and ``position`` (in the sequence).  A document of null or zero length
    returns one row of length 0 without a sequence.  Rows that repeat an id are
    documents of their own.
    """
    most = max(capacities)
    shards = max(1, -(-docs.count() // SHARD))
    size = F.greatest(F.coalesce(F.col(length), F.lit(0)), F.lit(0)).cast("long")
    pieces = (
        docs.select(F.col(doc_id).alias("doc_id"), size.alias("size"))
        .withColumn("piece", F.explode(F.sequence(F.lit(0), F.greatest(F.ceil(F.col("size") / most) - 1, F.lit(0)).cast("int"))))
        .withColumn("piece_start", F.col("piece").cast("long") * most)
        .withColumn("length", F.least(F.col("size") - F.col("piece_start"), F.lit(most)).cast("int"))
        .withColumn("shard", F.pmod(F.xxhash64("doc_id", "size", "piece"), F.lit(shards)))
        .drop("size")
    )

    def place(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("piece", "ascending"), ("length", "ascending")])
        bins, starts, sizes = pack(table["length"].to_numpy(), capacities, sequence_cost)
        shard = table["shard"].to_numpy()
        return (table.drop_columns(["shard"])
                .append_column("sequence_id", pa.array(shard * 2**24 + bins))
                .append_column("capacity", pa.array(sizes.astype(np.int32)))
                .append_column("position", pa.array(starts.astype(np.int32))))

    kinds = dict(pieces.dtypes)
    placed = pieces.where("length > 0").groupBy("shard").applyInArrow(
        place, f"doc_id {kinds['doc_id']}, piece int, piece_start long, length int, "
               "sequence_id long, capacity int, position int")
    empty = pieces.where("length = 0").drop("shard")
    return placed.unionByName(empty, allowMissingColumns=True)
