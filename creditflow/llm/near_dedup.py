"""Near duplicates by SimHash fingerprints.

A fingerprint is the bitwise majority of the hashes of a text's word shingles.
Fingerprints within a few bits of each other are found by pigeonring filtering: cut
the 64 bits into as many segments as there are allowed differences plus one and
arrange them in a ring.  If two fingerprints differ in at most that many bits, then
from some segment on the differences summed over the next 1, 2, 3, ... segments stay
below 1, 2, 3, ...: the first segment is equal and the second differs in one bit at most,
so one of its halves is equal as well.  That segment and half are the key
under which candidates meet, and the longer sums prune them before the full check.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditflow.session import store

SEED = 42
GROUP_KEYS = 1 << 20  # candidate keys that one group of buckets holds on average, at most
BUCKET_ROWS = 1 << 14  # fingerprints of one bucket above which it is cut into blocks, and about the size of these


def fingerprint(text: bytes | None, shingle: int) -> int:
    """64-bit SimHash of a UTF-8 text: A-Z lower-cased, words split at ASCII white
    space, XXH64 of each run of ``shingle`` words (the whole text if it has fewer).
    A text without words has fingerprint 0."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    n = max(1, len(words) - shingle + 1)
    if n == 1:
        hashes = np.array([xxhash.xxh64_intdigest(line, SEED)], np.uint64)
    else:
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        starts = np.concatenate(([0], ends[: n - 1] + 1))
        spans = map(slice, starts.tolist(), ends[shingle - 1:].tolist())
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(line.__getitem__, spans), repeat(SEED)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for part in range(0, n, 65536):
        octets = hashes[part:part + 65536].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def simhash(text: Column, shingle: int = 3) -> Column:
    """Fingerprint of a text column as a signed long with the same 64 bits."""

    @F.arrow_udf("long")
    def of_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch), np.uint64, len(batch))
            yield pa.array(prints.view(np.int64))

    return of_batches(text.cast("binary"))


def linked(prints: np.ndarray, masks: list[np.ndarray], distance: int) -> Iterator[tuple[int, int]]:
    """Links (as index pairs) that connect all fingerprints of one bucket that are within
    ``distance`` bits and pass the ring sums.  Each fingerprint is compared only
    with those not reached yet, so a bucket gives fewer links than it has members.
    ``masks[k]`` covers segments 1 to k + 1 after the equal one."""
    todo = np.arange(len(prints))
    while len(todo) > 1:
        reached, todo = [int(todo[0])], todo[1:]
        while reached and len(todo):
            one = reached.pop()
            differ = prints[todo] ^ prints[one]
            near = np.bitwise_count(differ & masks[0]) <= 1
            for k, mask in enumerate(masks[1:], 2):
                near[near] = np.bitwise_count(differ[near] & mask) <= k
            near[near] = np.bitwise_count(differ[near]) <= distance
            new = todo[near]
            yield from zip(repeat(one), new.tolist())
            reached.extend(new.tolist())
            todo = todo[~near]


def in_blocks(keyed: DataFrame) -> DataFrame:
    """``keyed`` with ``low`` and ``high``, the two blocks of its bucket (``way``, ``key``) that a row is compared in.

    A bucket of up to ``BUCKET_ROWS`` rows is one block.  A larger one is cut, and each of its blocks
    meets every other, so that its comparisons can be spread over tasks."""
    large = store(keyed.groupBy("way", "key").agg(F.ceil(F.count("*") / BUCKET_ROWS).cast("int").alias("blocks"))
                  .where("blocks > 1"), "large-buckets")
    others = F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("own"))
    return (
        keyed.join(large, ["way", "key"], "left")
        .withColumn("own", F.coalesce(F.pmod(F.xxhash64("print"), F.col("blocks")), F.lit(0)).cast("int"))
        .withColumn("other", F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(0))).otherwise(others)))
        .select("print", "id", "way", "key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    )


def near_links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Links ``a``, ``b`` (ids) between distinct fingerprints at most ``distance`` bits apart.

    ``prints`` has one row per fingerprint: ``print`` and ``id``.  The links connect
    everything that is within the distance, directly or over others.
    """
    segments = distance + 1
    cuts = np.linspace(0, 64, segments + 1).astype(int).tolist()
    widths = [b - a for a, b in zip(cuts, cuts[1:])]

    def bits(start: int, width: int) -> Column:
        return F.shiftrightunsigned("print", start).bitwiseAND(F.lit(2**width - 1))

    keys = []
    for i in range(segments):
        j = (i + 1) % segments
        half = widths[j] // 2
        for h, (start, width) in enumerate(((cuts[j], half), (cuts[j] + half, widths[j] - half))):
            keys.append(F.struct(F.lit(2 * i + h).alias("way"),
                                 F.shiftleft(bits(cuts[i], widths[i]), width).bitwiseOR(bits(start, width)).alias("key")))

    ring = []
    for i in range(segments):
        masks, mask = [], 0
        for j in range(1, segments - 1 if segments > 2 else segments):
            at = (i + j) % segments
            mask |= (2**widths[at] - 1) << cuts[at]
            masks.append(np.uint64(mask))
        ring.append(masks or [np.uint64(0)])

    def links(table: pa.Table) -> pa.Table:
        place = np.stack([table[c].to_numpy().astype(np.int64) for c in ("high", "low", "key", "way")])
        order = np.lexsort(place)
        place, way = place[:, order], place[-1, order]
        value, doc = (table[c].to_numpy()[order] for c in ("print", "id"))
        value = value.view(np.uint64)
        edges = np.flatnonzero(np.concatenate(([True], (place[:, 1:] != place[:, :-1]).any(axis=0), [True])))
        a, b = [], []
        for i in np.flatnonzero(np.diff(edges) > 1):
            lo, hi = edges[i], edges[i + 1]
            for x, y in linked(value[lo:hi], ring[way[lo] // 2], distance):
                a.append(doc[lo + x])
                b.append(doc[lo + y])
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = in_blocks(prints.select("print", "id", F.explode(F.array(*keys)).alias("k"))
                       .select("print", "id", "k.way", "k.key"))
    groups = max(4 * tasks, placed.count() // GROUP_KEYS)
    return (
        placed.groupBy(F.pmod(F.xxhash64("way", "key", "low", "high"), F.lit(groups)))
        .applyInArrow(links, "a long, b long")
        .where("a <> b")
    )


def components(links: DataFrame) -> DataFrame:
    """Connected components: ``id`` and its component's smallest id, for every linked id but that one.

    Alternates two steps until nothing changes: every id's larger neighbours, then every
    id's smaller neighbours, are linked to its smallest neighbour.  The number of rounds
    grows with the logarithm of the longest chain."""
    links = links.select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("to")).where("id <> to").distinct()
    links, before = store(links, "links"), None
    while True:
        both = links.union(links.select(F.col("to").alias("id"), F.col("id").alias("to")))
        least = both.groupBy("id").agg(F.least(F.min("to"), F.col("id")).alias("least"))
        large = (both.where("to > id").join(least, "id").select(F.col("to").alias("id"), F.col("least").alias("to"))
                 .where("id <> to").distinct())
        large = store(large, "links")
        least = large.groupBy("id").agg(F.min("to").alias("least"))
        small = large.join(least, "id")
        links = store(small.select(F.col("to").alias("id"), F.col("least").alias("to")).where("id <> to")
                      .union(least.select("id", F.col("least").alias("to"))).distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("id", "to").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select("id", F.col("to").alias("component_id"))
        before = state


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``fingerprint`` (long) and ``component_id``, the
    smallest id that can be reached over texts whose fingerprints differ in at most
    ``distance`` bits.  Null and empty texts have fingerprint 0 and link like others.
    Rows that repeat an id are linked through it; a row without an id is its own
    component (null)."""
    marked = store(docs.select(F.col(doc_id).alias("doc_id"), simhash(F.col(text), shingle).alias("print")),
                   "fingerprints")
    heads = store(marked.where("doc_id is not null").groupBy("print").agg(F.min("doc_id").alias("id")), "heads")
    same_id = marked.groupBy("doc_id").agg(F.min("print").alias("p"), F.max("print").alias("q")).where("p <> q")
    repeats = (marked.join(same_id.select("doc_id"), "doc_id").join(heads, "print")
               .select(F.col("doc_id").alias("a"), F.col("id").alias("b")))
    found = components(near_links(heads, distance).union(repeats))
    groups = heads.join(found, "id", "left").select("print", F.coalesce("component_id", "id").alias("component_id"))
    return (
        marked.join(groups, "print", "left")
        .select("doc_id", F.col("print").alias("fingerprint"),
                F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))
    )
