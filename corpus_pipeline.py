"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, root)`` and returns the documents that go on, with the columns they
came with; the last returns their places in the sequences.  ``run`` writes every stage's result
before the next one reads it, so a lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.llm import exact_dedup, mixing, near_dedup, packing, toxicity
from creditflow.llm.queries import TOXICITY_LIMIT
from creditflow.llm.words import letter_share, word_count
from creditflow.session import store
from creditflow.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity model, learned from the labelled ones, does not reject."""
    model = toxicity.fit_toxicity(docs, read_table(spark, root, "labels"))
    return docs.where(toxicity.toxicity_score(F.col("text"), model) < TOXICITY_LIMIT)


def drop_equal(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of equal texts."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    rows = docs.select("doc_id", "text", F.struct(*others).alias("others")) if others else docs
    kept = exact_dedup.mark_duplicates(rows).where("kept")
    return kept.select("doc_id", "text", *["others.*"] * bool(others)).select(docs.columns)


def numbered(docs: DataFrame, name: str) -> DataFrame:
    """Every document as ``row``, with a ``row_key`` of its own.

    Ids can be missing or repeated.  The keys are written with the rows, so all later reads agree."""
    return store(docs.select(F.monotonically_increasing_id().alias("row_key"), F.struct("*").alias("row")), name)


def drop_similar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates (one without an id if none has one)."""
    rows = numbered(docs, "similar-rows")
    groups = near_dedup.near_duplicates(rows, doc_id="row_key", text="row.text").select(
        F.col("doc_id").alias("row_key"), "component_id")
    order = F.struct(F.col("row.doc_id").isNull(), F.col("row.doc_id"), F.col("row_key"))
    first = (rows.select("row_key", order.alias("order")).join(groups, "row_key")
             .groupBy("component_id").agg(F.min_by("row_key", "order").alias("row_key")))
    return rows.join(first, "row_key", "left_semi").select("row.*")


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the mix takes them; those it does not take are left out."""
    rows = numbered(docs, "mix-rows")
    text = F.col("row.text")
    taken = (mixing.mix_sources(rows, word_count(text), letter_share(text), doc_id="row.doc_id", source="row.source",
                                row_key="row_key")
             .where("copies > 0").select("row_key", F.col("copies").alias("mix_copies")))
    return (rows.join(taken, "row_key").select("row", F.explode(F.sequence(F.lit(1), "mix_copies")))
            .select("row.*"))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Places of the documents in training sequences."""
    return packing.pack_documents(docs.select("doc_id", word_count(F.col("text")).alias("length")))


STAGES = [
    ("drop toxic documents", drop_toxic),
    ("drop equal texts", drop_equal),
    ("drop near duplicates", drop_similar),
    ("mix sources", mix),
    ("pack sequences", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents`` under ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
