"""Conversations as a trie of their turns: what many conversations begin with is one node.

A node stands for all conversations that share their first turns.  It is named by a hash of those turns
(a polynomial of the turns' digests modulo a prime of 127 bits).  Such hashes can be continued from one
piece of a conversation to the next, so sorted turns are hashed in even ranges and a conversation of
any length is spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.llm.tree_totals import subtree_totals
from creditflow.session import store

PRIME, BASE = 2**127 - 1, 0x5851F42D4C957F2D14057B7EF767814F
ROOT = bytes(16)
IDS = 4096  # conversation ids in one piece of a list, at most


def _joined(before: int, after: int, length: int) -> int:
    """Hash of a run of turns followed by ``length`` others."""
    return (before * pow(BASE, length, PRIME) + after) % PRIME


def prefixes(turns: DataFrame) -> DataFrame:
    """One row per turn: ``conv_id``, ``depth`` (its place, from 1), ``node`` and ``parent`` (hashes of the
    conversation up to and before it) and ``bytes`` of its text."""
    role = F.coalesce("role", F.lit(""))
    content = F.sha2(F.concat(F.length(role).cast("string"), F.lit(" "), role, F.coalesce("text", F.lit(""))), 256)
    small = store(turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", F.unhex(F.substring(content, 1, 32)).alias("digest"),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("bytes"), F.monotonically_increasing_id().alias("row")), "turns")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first, conv, depth, value = TaskContext.get().partitionId(), None, None, 0, 0
        for batch in batches:
            depths, values = [], []
            for own, digest in zip(batch["conv_id"].to_pylist(), batch["digest"].to_pylist()):
                if own != conv:
                    first = own if conv is None else first
                    conv, depth, value = own, 0, 0
                before, value, depth = value, (value * BASE + int.from_bytes(digest) + 1) % PRIME, depth + 1
                depths.append(depth)
                values.append((before.to_bytes(16), value.to_bytes(16)))
            yield pa.record_batch({
                "part": pa.array([part] * len(batch), pa.int32()), "first": pa.array([first] * len(batch), pa.int64()),
                "conv_id": batch["conv_id"], "depth": pa.array(depths, pa.int64()), "parent": pa.array([p for p, _ in values], pa.binary()),
                "node": pa.array([n for _, n in values], pa.binary()), "bytes": batch["bytes"]})

    order = ["conv_id", F.col("turn").asc_nulls_first(), "digest", "row"]
    pieces = store(small.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        scan, "part int, first long, conv_id long, depth long, parent binary, node binary, bytes long"), "pieces")

    # What a conversation cut by a range has before it; one row per range.
    carried, last = {}, None
    for r in pieces.groupBy("part").agg(F.first("first").alias("first"), F.max(F.struct("conv_id", "depth", "node")).alias("last")
                                        ).orderBy("part").collect():
        if last and last[0] == r.first:
            carried[r.part] = last[1:]
        conv, depth, value = r.last[0], r.last[1], int.from_bytes(r.last[2])
        if conv == r.first and r.part in carried:
            depth, value = last[1] + depth, _joined(last[2], value, depth)
        last = conv, depth, value

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.select(["conv_id", "depth", "node", "parent", "bytes"]).to_pylist()
            for row, part, first in zip(rows, batch["part"].to_pylist(), batch["first"].to_pylist()):
                if part in carried and row["conv_id"] == first:
                    depth, value = carried[part]
                    for name, length in (("node", row["depth"]), ("parent", row["depth"] - 1)):
                        row[name] = _joined(value, int.from_bytes(row[name]), length).to_bytes(16)
                    row["depth"] += depth
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                ("conv_id", pa.int64()), ("depth", pa.int64()), ("node", pa.binary()), ("parent", pa.binary()), ("bytes", pa.int64())]))

    return pieces.mapInArrow(whole, "conv_id long, depth long, node binary, parent binary, bytes long") if carried else pieces.select(
        "conv_id", "depth", "node", "parent", "bytes")


def id_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ``conv_id`` of each ``node``.

    Ids are joined in pieces of at most ``IDS`` and hashed piece by piece, so a node may have any number."""
    pieces = (ends.groupBy("node", F.floor(F.col("conv_id") / IDS).alias("piece"))
              .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            found = []
            for own, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist()):
                if own == node:
                    state.update(b",")
                else:
                    found += [(node, state.hexdigest())] if state else []
                    node, state = own, hashlib.sha256()
                state.update(ids.encode())
            yield pa.record_batch({"node": pa.array([n for n, _ in found], pa.binary()), "ends_sha256": pa.array([d for _, d in found], pa.string())})
        if state:
            yield pa.record_batch({"node": pa.array([node], pa.binary()), "ends_sha256": pa.array([state.hexdigest()])})

    return (pieces.repartition("node").sortWithinPartitions("node", "piece").select("node", "ids")
            .mapInArrow(digests, "node binary, ends_sha256 string"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of a conversation, the empty one (``depth`` 0) included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` can list further ``conv_id`` that
    have no turns.  Turns go by ``turn`` (null first), ties by content; null roles and texts are empty.
    Turns without a ``conv_id`` take no part, and an empty table has no nodes.

    Columns: ``conv_id`` (smallest of those that begin so; with ``depth`` it names the node), ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, and over the node and all below it ``n_leaves`` and ``saved_tokens``, the
    bytes of text that need not be stored or computed again because conversations share them;
    ``ends_sha256`` is the digest of the ids of the conversations that end here.
    """
    rows = store(prefixes(turns), "prefixes")
    ids = rows.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.select(F.col("conv_id").cast("long")))
    ids = ids.where("conv_id is not null").distinct()
    root = F.lit(ROOT)
    nodes = (
        rows.groupBy("node").agg(F.min("parent").alias("parent"), F.min("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
                                 F.count("*").alias("n_convs"), F.min("bytes").alias("bytes"))
        .union(ids.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
            root, F.lit(None).cast("binary"), F.lit(0).cast("long"), "conv_id", "n_convs", F.lit(0).cast("long")))
    )
    nodes = store(nodes, "trie")
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = store(nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))), "trie")

    totals = subtree_totals(nodes.select(
        "node", "parent", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_tokens")), ["n_leaves", "saved_tokens"])
    last = rows.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    ends = id_digests(ids.join(last, "conv_id", "left").select("conv_id", F.coalesce("node", root).alias("node")))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(totals, "node").join(ends, "node", "left").join(parents, "parent", "left")
        .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
    )
