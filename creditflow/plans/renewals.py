"""Loans that were renewed or restructured into other loans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.session import store


def follow_links(links: DataFrame) -> DataFrame:
    """Where a walk along ``links`` (``id``, ``next``; one link an id) ends: ``id``, ``end``, ``steps``, ``circle``.

    Every id jumps to where its target has jumped, so the distance doubles each round and a chain of any length
    needs few of them.  A walk that runs into a circle ends at the smallest id of that circle."""
    known = links.select(F.col("id").alias("next"), F.lit(True).alias("moving"))
    walk = links.join(known, "next", "left").select(
        "id", F.col("next").alias("end"), F.lit(1).cast("long").alias("steps"), F.col("next").alias("least"),
        F.coalesce("moving", F.lit(False)).alias("moving"))
    length, before = 1, None
    while True:
        walk = store(walk, "walks")
        moving = walk.where("moving").count()
        # As long as a walk can still end, each round ends some.  Circles are measured once a walk is as long as all that is left.
        if moving == before and length >= moving or not moving:
            break
        on = walk.select(F.col("id").alias("end"), F.struct("end", "steps", "least", "moving").alias("on"))
        walk = walk.where("not moving").union(walk.where("moving").join(on, "end").select(
            "id", "on.end", F.col("steps") + F.col("on.steps"), F.least("least", "on.least"), "on.moving"))
        length, before = 2 * length, moving
    circles = walk.where("moving").select(F.col("id").alias("end"), F.col("least").alias("smallest"))
    return walk.join(circles, "end", "left").select(
        "id", F.when(F.col("moving"), F.col("smallest")).otherwise(F.col("end")).alias("end"), "steps", F.col("moving").alias("circle"))


def renewal_chains(loans: DataFrame) -> DataFrame:
    """The loan in which each loan's debt ended, over any number of renewals and restructurings.

    ``rollovers`` counts the steps to it and is null where they run into a circle; ``merged_loans`` and
    ``first_disbursed_on`` describe all loans that end in the same one."""
    following = loans.select(F.col("loan_id").alias("id"), F.coalesce("renewed_id", "restructured_id").alias("next"))
    ends = follow_links(following.join(loans.select(F.col("loan_id").alias("next")), "next", "left_semi").select("id", "next"))
    found = loans.select("loan_id", "disbursed_on").join(ends.withColumnRenamed("id", "loan_id"), "loan_id", "left").select(
        "loan_id", "disbursed_on", F.coalesce("end", "loan_id").alias("final_id"),
        F.when(F.coalesce("circle", F.lit(False)), None).otherwise(F.coalesce("steps", F.lit(0))).cast("int").alias("rollovers"))
    merged = found.groupBy("final_id").agg(F.count("*").alias("merged_loans"), F.min("disbursed_on").alias("first_disbursed_on"))
    return found.join(merged, "final_id").select("loan_id", "final_id", "rollovers", "merged_loans", "first_disbursed_on")
