"""CRM deal cleaning: rates, tax ids, invoice lists and superseded stages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.functions.common import norm_text
from creditflow.functions.numbers import parse_rate
from creditflow.functions.text import clean_tax_id


def parse_rates(deals: DataFrame) -> DataFrame:
    return deals.select("deal_id", "rate_text", parse_rate("rate_text").alias("rate"))


def clean_tax_ids(deals: DataFrame) -> DataFrame:
    return deals.select("deal_id", clean_tax_id("debtor_tax_id").alias("debtor_tax_id"),
                        clean_tax_id("seller_tax_id").alias("seller_tax_id"))


def invoice_lists(deals: DataFrame) -> DataFrame:
    """Distinct invoice numbers of each operation code across its deals,
    sorted in byte order and joined by ', '.  An operation's list is bounded
    by the invoices of its own deals."""
    items = deals.where(F.col("auction_code").isNotNull()).select(
        "auction_code", F.transform(F.split("invoice_list", ","), lambda x: F.trim(x)).alias("items"))
    items = items.select("auction_code", F.filter("items", lambda x: x != "").alias("items"))
    g = items.groupBy("auction_code").agg(F.array_distinct(F.flatten(F.collect_list("items"))).alias("s"))
    g = g.select(F.col("auction_code").alias("code"), F.array_sort("s").alias("s"))
    return g.select("code", F.array_join("s", ", ").alias("invoices"), F.size("s").cast("int").alias("count"))


def drop_superseded_deals(deals: DataFrame, stage: str = "closed") -> DataFrame:
    """If any deal of a code is in ``stage``, keep only its deals in that
    stage; other codes (and deals without code) keep all their deals."""
    in_stage = norm_text("stage") == stage.strip().lower()
    codes = deals.where(in_stage & F.col("auction_code").isNotNull()).select("auction_code").distinct()
    superseded = deals.join(codes, "auction_code", "left_semi").where(~in_stage | F.col("stage").isNull())
    kept = deals.join(superseded.select("deal_id"), "deal_id", "left_anti")
    return kept.select("deal_id", "auction_code", "stage")
