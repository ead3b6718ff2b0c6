"""Exact duplicates by sorting content.

Texts are equal when they are identical without white space.  Documents are range
partitioned at sampled splitters by their leading characters and digest, which
puts equal texts side by side after the external sort; runs are then told apart by
comparing neighbouring texts in full.

A text that many documents share would put them all into one range.  Such texts
are counted beforehand with map-side sums; their documents are spread over ranges
by id and take the result of the count instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditflow.llm.words import SPACES

HEAD = 16  # characters of the text in the sort key: splitters stay small for any text length


def mark_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of equal texts the row with the most characters in its original text stays,
    then the one with the smallest id.  A null text counts as empty.  Of rows that
    repeat the kept id with an equal text, one is kept.  The four names (and those
    beginning with ``dup_``) are overwritten if ``docs`` has them.
    """
    spark = docs.sparkSession
    plain = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), SPACES, "")
    length = F.length(F.coalesce(F.col(text), F.lit("")))
    keyed = docs.withColumn("text_sha256", F.sha2(plain, 256)).withColumn("dup_head", F.substring(plain, 1, HEAD))

    # Texts with over 1 / (4 * partitions) of all rows: fewer than 4 * partitions of them.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    common = max(2, docs.count() // (4 * tasks))
    digest = F.unhex("text_sha256")
    common_texts = (
        keyed.groupBy(digest.alias("dup_digest"))
        .agg(F.count(F.lit(1)).alias("dup_count"), F.min(F.struct((-length).alias("l"), F.col(doc_id).alias("id"))).alias("best"))
        .where(F.col("dup_count") > common)
        .select("dup_digest", "dup_count", F.col("best.id").alias("dup_keep"))
    )

    ranged = (
        keyed.withColumn("dup_digest", digest).join(F.broadcast(common_texts), "dup_digest", "left")
        .withColumn("dup_spread", F.when(F.col("dup_count").isNotNull(), F.xxhash64(F.col(doc_id))))
        .drop("dup_digest")
        .repartitionByRange("dup_head", "text_sha256", "dup_spread")
        .withColumn("dup_text", plain).withColumn("dup_length", length)
    )
    run = Window.partitionBy("dup_head", "text_sha256", "dup_spread", "dup_text")
    ordered = run.orderBy(F.col("dup_length").desc(), F.col(doc_id))
    return (
        ranged.withColumn("keep_id", F.when(F.col("dup_count").isNotNull(), F.col("dup_keep"))
                          .otherwise(F.first(doc_id).over(ordered)))
        .withColumn("group_size", F.coalesce("dup_count", F.count(F.lit(1)).over(run)))
        .withColumn("kept", (F.row_number().over(ordered) == 1) & F.col("keep_id").eqNullSafe(F.col(doc_id)))
        .drop("dup_head", "dup_spread", "dup_text", "dup_length", "dup_count", "dup_keep")
    )
