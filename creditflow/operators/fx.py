"""Exchange rates: month-end rates and currency conversion.

The daily table has one row per calendar day, so any table derived from it
with one row per month has a size bounded by the calendar (about a hundred
rows per decade).  That bound is what makes broadcasting it safe at any data
volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from creditflow.functions.common import as_col, money
from creditflow.functions.dates import period_of


def month_end_fx(fx_daily: DataFrame) -> DataFrame:
    """Last non-zero daily rate of each month: ``period``, ``cut``, ``rate``.

    Months without any non-zero quote are absent.
    """
    quoted = fx_daily.where(F.col("rate") > 0)
    by_month = quoted.groupBy(F.trunc("day", "MM").alias("m")).agg(
        F.max_by("rate", "day").alias("rate"))
    return by_month.select(period_of("m").alias("period"), F.last_day("m").alias("cut"),
                           F.col("rate").cast("decimal(12,6)").alias("rate"))


def monthly_rates(fx_daily: DataFrame) -> DataFrame:
    """Dense monthly rate table: every month from the first quoted month to
    the last one, each with the month-end rate of the
    latest month (itself or earlier) that has a quote."""
    me = month_end_fx(fx_daily)
    bounds = me.agg(F.min("cut").alias("lo"), F.max("cut").alias("hi"))
    spine = bounds.select(F.explode(F.sequence(
        F.trunc("lo", "MM"), F.trunc("hi", "MM"),
        F.expr("INTERVAL 1 MONTH"))).alias("m")).select(period_of("m").alias("period"))
    w = Window.orderBy("period").rowsBetween(Window.unboundedPreceding, 0)
    dense = spine.join(me.select("period", "rate"), "period", "left")
    # A single small partition: the table is bounded by the calendar.
    return dense.select("period", F.last("rate", ignorenulls=True).over(w).alias("rate"))


def with_monthly_rate(df: DataFrame, period: Column | str, rates: DataFrame,
                      out: str = "rate") -> DataFrame:
    """Attach the dense monthly rate of ``period`` (broadcast: bounded size).
    Months after the last quoted one take its rate, however late they are."""
    r = rates.select(F.col("period").alias("_fx_period"), F.col("rate").alias(out))
    last = r.select(F.max("_fx_period")).scalar()
    month = F.when(as_col(period).isNotNull(), F.least(as_col(period), last))
    return (df.withColumn("_fx_month", month)
              .join(F.broadcast(r), F.col("_fx_month") == F.col("_fx_period"), "left")
              .drop("_fx_period", "_fx_month"))


def to_pen(amount, currency, rate) -> Column:
    """Amount in PEN: unchanged for PEN, times the rate (to cents) for USD."""
    a = as_col(amount)
    return F.when(as_col(currency) == "USD", money(a * as_col(rate))).otherwise(a)


def convert_currency(df: DataFrame, cols: list[str], currency: str, period: Column | str,
                     rates: DataFrame, suffix: str = "_pen", default_rate=None) -> DataFrame:
    """Add ``<col>_pen`` columns converting USD amounts at the monthly rate of
    ``period``; ``default_rate`` fills months with no rate when given."""
    out = with_monthly_rate(df, period, rates, "_fx_rate")
    rate = F.col("_fx_rate")
    if default_rate is not None:
        rate = F.coalesce(rate, F.lit(default_rate).cast("decimal(12,6)"))
    for c in cols:
        out = out.withColumn(f"{c}{suffix}", to_pen(F.col(c), F.col(currency), rate))
    return out.drop("_fx_rate")
