"""Positions of investors and sales targets against results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.functions.common import MONEY, norm_text
from creditflow.functions.dates import period_of
from creditflow.functions.numbers import parse_cash_amount, parse_rate_percent
from creditflow.functions.parsing import parse_date_text
from creditflow.functions.text import clean_tax_id
from creditflow.operators.fx import monthly_rates, to_pen, with_monthly_rate
from creditflow.operators.windows import number_within_buckets
from creditflow.plans.factoring import live_requests
from creditflow.plans.reports import disbursed


def investor_positions(requests: DataFrame, bids: DataFrame, payouts: DataFrame) -> DataFrame:
    """Capital placed, repaid and outstanding of each investor by currency, with fees and tax.

    Winning bids and payouts are stacked, not joined, so neither multiplies the other.
    """
    live = live_requests(requests).select("request_id", "currency")
    investor = F.trim("investor").alias("investor")
    won = bids.where(norm_text("status") == "won").select(
        "request_id", investor, F.col("amount").alias("invested"), F.col("request_id").alias("_operation"))
    paid = payouts.select("request_id", investor, F.col("capital").alias("repaid"), "success_fee", "withheld_tax")
    rows = won.unionByName(paid, allowMissingColumns=True).join(live, "request_id")
    sums = ["invested", "repaid", "success_fee", "withheld_tax"]
    g = rows.groupBy("investor", "currency").agg(
        F.countDistinct("_operation").alias("operations"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast(MONEY).alias(c) for c in sums])
    return g.select("investor", "currency", "operations", "invested", "repaid",
                    (F.col("invested") - F.col("repaid")).cast(MONEY).alias("outstanding"),
                    "success_fee", "withheld_tax")


def _name(column: str):
    name = F.upper(F.trim(column))
    return F.when(name != "", name)


def _whole_number(column: str):
    text = F.trim(column)
    return F.when(text.rlike("^[+-]?[0-9]+$"), text.try_cast("int"))


def load_targets(targets: DataFrame, loaded_at) -> DataFrame:
    """Monthly sales targets as typed columns, stamped with the load time.  Lines without
    month, executive or national id are left out."""
    national_id = clean_tax_id("national_id")
    t = targets.select(
        "target_id", parse_date_text("cut_text").alias("cut"), _name("executive").alias("executive"),
        F.when(norm_text("national_id") != "nan", national_id).alias("national_id"),
        *[_name(c).alias(c) for c in ("zone", "channel", "coordinator")],
        parse_cash_amount("profit_text").alias("profit"), parse_cash_amount("financed_text").alias("financed"),
        parse_rate_percent("all_in_rate_text").alias("all_in_rate"),
        _whole_number("new_sellers_text").alias("new_sellers"),
        _whole_number("seller_stock_text").alias("seller_stock"))
    return t.na.drop(subset=["cut", "executive", "national_id"]).select(
        "*", period_of("cut").alias("period"), F.lit(loaded_at).cast("timestamp").alias("_timestamp"))


def target_attainment(targets: DataFrame, requests: DataFrame, fx_daily: DataFrame) -> DataFrame:
    """PEN disbursed and new sellers of each executive and month beside the target.

    The last line for a month and executive is the target.  A seller is new in its first
    operation ever, whoever sold it.
    """
    lines = targets.select("target_id", period_of(parse_date_text("cut_text")).alias("period"),
                           _name("executive").alias("executive"),
                           F.struct(parse_cash_amount("financed_text").alias("financed_target"),
                                    _whole_number("new_sellers_text").alias("new_sellers_target")).alias("line"))
    goals = (lines.where(F.col("period").isNotNull() & F.col("executive").isNotNull())
             .groupBy("period", "executive").agg(F.max_by("line", "target_id").alias("line"))
             .select("period", "executive", "line.*"))
    ops = number_within_buckets(disbursed(requests), "seller_tax_id", ["disbursed_at", "code"],
                                F.to_date("disbursed_at"))
    ops = with_monthly_rate(ops, "period", monthly_rates(fx_daily), "_rate")
    results = (ops.select("period", _name("executive").alias("executive"), "seq",
                          to_pen("financed", "currency", "_rate").alias("_pen"))
               .where(F.col("executive").isNotNull()).groupBy("period", "executive")
               .agg(F.sum("_pen").alias("_pen"), F.count_if(F.col("seq") == 1).alias("_new")))
    pen = F.coalesce("_pen", F.lit(0)).cast(MONEY)
    return goals.join(results, ["period", "executive"], "full").select(
        "period", "executive", "financed_target", pen.alias("financed_pen"),
        F.try_divide(pen.cast("double"), F.col("financed_target").cast("double")).alias("attainment"),
        "new_sellers_target", F.coalesce("_new", F.lit(0)).cast("bigint").alias("new_sellers"))
