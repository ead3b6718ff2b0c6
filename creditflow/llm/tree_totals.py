"""Sums over subtrees by tree contraction.

Each round rakes the leaves into their parents and compresses every chain of nodes with a single
child into a link, whose length halves with each join.  Both together at least halve the leaves, so
the number of joins grows with the logarithm of the tree's size, however deep or wide it is.  The
compressed chains are then expanded again, last round first, to give their nodes their sums.

Joins match unique keys on both sides, and children are added up before they meet their parent, so
a node with very many children lands in no single task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.session import store


def _plus(*columns):
    return reduce(lambda a, b: a + b, (F.coalesce(c, F.lit(0)) for c in columns))


def subtree_totals(tree: DataFrame, values: list[str]) -> DataFrame:
    """``node`` and the sum of each of ``values`` over the node and all below it.

    ``tree`` has one row per ``node``, its ``parent`` (null at a root) and ``values`` (whole numbers, null
    counts 0).  The links must form trees; a ``parent`` that is no node makes a root."""
    # Beside its own value a node carries, as "up_", that of the chain between it and its parent.
    live = tree.select("node", "parent", *(_plus(F.col(v)).cast("long").alias(v) for v in values),
                       *(F.lit(0).cast("long").alias(f"up_{v}") for v in values))
    done, chains = [], []
    while True:
        parents = live.select(F.col("parent").alias("node")).where("node is not null").distinct()
        live = store(live.join(parents.withColumn("inner", F.lit(True)), "node", "left"), "tree")
        done.append(live.where("inner is null").select("node", *values))

        leaf, node = F.col("inner").isNull(), F.struct("node", *(f"up_{v}" for v in values))
        below = live.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
            *(F.sum(F.when(leaf, F.col(v) + F.col(f"up_{v}"))).alias(f"raked_{v}") for v in values),
            F.count_if(~leaf).alias("others"), F.min(F.when(~leaf, node)).alias("child"))
        rest = store(live.where("inner").join(below, "node").select(
            "node", "parent", *(_plus(F.col(v), F.col(f"raked_{v}")).alias(v) for v in values),
            *(f"up_{v}" for v in values), "child", ((F.col("others") == 1) & F.col("parent").isNotNull()).alias("single")),
            "raked-tree")
        if rest.isEmpty():
            break

        chain = rest.where("single").select(
            "node", F.col("child.node").alias("end"), F.lit(1).cast("long").alias("steps"),
            *((F.col(v) + F.col(f"child.up_{v}")).alias(v) for v in values))
        chain = _to_ends(chain, ["steps", *values])
        chains.append(chain)
        top = F.max(F.struct("steps", "parent", *((F.col(v) + F.col(f"up_{v}")).alias(v) for v in values)))
        tops = (chain.join(rest.select("node", "parent", *(f"up_{v}" for v in values)), "node")
                .groupBy(F.col("end").alias("node")).agg(top.alias("top")))
        live = rest.where("not single").join(tops, "node", "left").select(
            "node", F.when(F.col("top").isNull(), F.col("parent")).otherwise(F.col("top.parent")).alias("parent"), *values,
            *(F.coalesce(F.col(f"top.{v}"), F.col(f"up_{v}")).alias(f"up_{v}") for v in values))

    for chain in reversed(chains):
        ends = reduce(DataFrame.union, done).select(F.col("node").alias("end"), *(F.col(v).alias(f"end_{v}") for v in values))
        done.append(store(chain.join(ends, "end").select(
            "node", *((F.col(v) + F.col(f"end_{v}")).alias(v) for v in values)), "expanded-tree"))
    return reduce(DataFrame.union, done)


def _to_ends(chain: DataFrame, values: list[str]) -> DataFrame:
    """``chain`` with every ``end`` moved on to the first node that is no ``node`` of it, and ``values`` summed on the way.

    Rows that have arrived take no part in later joins, so an end that a long chain shares is no hot key."""
    chain = chain.withColumn("moving", F.lit(True))
    while True:
        chain = store(chain, "chains")
        moving = chain.where("moving")
        if moving.isEmpty():
            return chain.drop("moving")
        on = chain.select(F.col("node").alias("end"), F.col("end").alias("next"), F.col("moving").alias("next_moving"),
                          *(F.col(v).alias(f"next_{v}") for v in values))
        chain = chain.where("not moving").union(moving.join(on, "end", "left").select(
            "node", F.coalesce("next", "end").alias("end"), *(_plus(F.col(v), F.col(f"next_{v}")).alias(v) for v in values),
            F.coalesce("next_moving", F.lit(False)).alias("moving")))
