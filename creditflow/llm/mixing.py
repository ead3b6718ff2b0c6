"""Mixing text sources to target weights.

Every source gets a word budget by its weight.  A budget of one or more times
the source's size takes the whole source that often; what is left of the budget
is filled with a weighted sample without replacement (Efraimidis and Spirakis):
each document draws the key ``-ln(u) / quality`` and documents are taken by
ascending key until the running sum of their words reaches the rest.

Running sums are taken in two steps, over key ranges and then inside each range,
so that a source holding most of the rows is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditflow.session import store

KEY_RANGES = 4096
RATES = (0.01, 0.03, 0.1, 0.3, 1.0)  # qualities for which key ranges are even


def key_range(key: Column) -> Column:
    """Range of a sampling key, from 0 to ``KEY_RANGES``, ascending with the key.

    Keys of documents of one quality are distributed exponentially.  Ranges are even in the average of
    these distributions over ``RATES``, so none gets more than 17 / ``KEY_RANGES`` of the documents of
    any quality between the lowest and the highest rate."""
    above = sum((F.exp(-key * F.lit(rate)) for rate in RATES[1:]), F.exp(-key * F.lit(RATES[0]))) / len(RATES)
    return F.floor((1 - above) * KEY_RANGES).cast("int")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, cap: float) -> DataFrame:
    """Word budget of each source.

    ``sizes`` has one row per source (``source``, ``source_size``).  Sources in
    code point order, null last, take ``weights`` in turn and split ``share`` times
    all words by them.  No budget exceeds ``cap`` times its source; the excess goes
    to the other sources by weight.  With sources in order of ``cap * size / weight``
    that is one level L such that every budget is ``min(cap * size, L * weight)``.
    """
    everything = Window.partitionBy()
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    filling = Window.orderBy("fills_at", "rank")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return (
        sizes.withColumn("rank", rank)
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                           (F.col("rank") % len(weights) + 1).cast("int")))
        .withColumn("most", F.col("source_size") * F.lit(float(cap)))
        .withColumn("fills_at", F.col("most") / F.col("weight"))
        .withColumn("budget", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("level", (F.col("budget") - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
                    / F.sum("weight").over(after))
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("fills_at"), F.col("level"))).over(everything))
        .select("source", "source_size",
                F.coalesce(F.least("most", F.col("level") * F.col("weight")), F.col("most")).alias("target"))
    )


def mix_sources(docs: DataFrame, size: Column, quality: Column, weights: Sequence[float] = (3, 1, 2),
                share: float = 1.5, cap: float = 2.0, seed: int = 17,
                doc_id: str = "doc_id", source: str = "source", row_key: str | None = None) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per row of ``docs``: ``doc_id``, ``source``, ``size``,
    ``source_size``, ``target`` (of the source), ``copies`` and ``taken``
    (``size * copies``).  The document on the edge of a budget is taken if that
    brings the source closer to it, so a source misses its target by at most half a
    document.  A document's draw depends on ``seed`` and its id alone, so reruns
    agree.  Documents of size 0 never change a sum; null sources form one source;
    rows repeating an id are separate documents with the same draw.  To tell these apart,
    name a column that is unique as ``row_key``: it is returned too, settles their order and
    gives rows without an id draws of their own.
    """
    keys = [] if row_key is None else ["row_key"]
    drawn = F.xxhash64(F.col(doc_id), F.lit(seed))
    if row_key is not None:
        drawn = F.when(F.col(doc_id).isNull(), F.xxhash64(F.col(row_key), F.lit(seed))).otherwise(drawn)
    draw = (F.shiftrightunsigned(drawn, 11) + F.lit(0.5)) / F.lit(float(2**53))
    key = -F.log(draw) / F.greatest(F.coalesce(quality, F.lit(0.0)), F.lit(RATES[0]))
    items = store(
        docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), size.cast("long").alias("size"),
                    key.alias("key"), *[F.col(row_key).alias(k) for k in keys])
        .withColumn("range", key_range(F.col("key"))), "mix-items")
    ranges = items.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")),
                             weights, share, cap)
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (
        ranges.withColumn("offset", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
        .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .select(F.col("source").alias("of"), F.col("range").alias("at"), "offset", "source_size", "target")
    )
    inside = (Window.partitionBy("source", "range").orderBy("key", "doc_id", *keys)
              .rowsBetween(Window.unboundedPreceding, -1))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.col("target") - F.col("epochs") * F.col("source_size")
    reached = F.col("offset") + F.col("before") + F.col("size") / 2
    return (
        items.withColumn("before", F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .join(ranges, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("at")))
        .withColumn("epochs", epochs)
        .withColumn("copies", (F.col("epochs") + F.when((rest > 0) & (reached <= rest), 1).otherwise(0)).cast("int"))
        .select("doc_id", "source", "size", "source_size", "target", "copies",
                (F.col("size") * F.col("copies")).alias("taken"), *keys)
    )
