"""Month spines and interval expansion.

Spark has no interval join: joining rows to every month-end between a start
and an end would become a nested-loop join.  Instead each row generates its
own months with ``explode(sequence(...))``, which is a narrow, per-row
operation that partitions with the row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.functions.common import as_col
from creditflow.functions.dates import period_of


def _date_lit(d) -> Column:
    if isinstance(d, Column):
        return d
    if isinstance(d, str):
        d = dt.date.fromisoformat(d)
    return F.lit(d)


def month_starts(start, end) -> Column:
    """Array of first days of the months from ``start``'s month through
    ``end``'s month; empty when the end month precedes the start month and
    null when either bound is null.  Stepping on first days keeps every
    month-end exact (a Feb 29 plus one month would drift)."""
    s = F.trunc(as_col(start), "MM")
    e = F.trunc(as_col(end), "MM")
    return F.when(e >= s, F.sequence(s, e, F.expr("INTERVAL 1 MONTH"))).when(
        s.isNotNull() & e.isNotNull(), F.array().cast("array<date>"))


def month_spine(spark: SparkSession, start, as_of) -> DataFrame:
    """One row per month-end from ``start``'s month through ``as_of``'s month,
    dense and unbounded in length: ``period`` (yyyyMM) and ``cut``."""
    one = spark.range(1).select(F.explode(month_starts(_date_lit(start), _date_lit(as_of))).alias("m"))
    return one.select(period_of("m").alias("period"), F.last_day("m").alias("cut"))


def expand_active_months(df: DataFrame, start: str, end: str | None, as_of,
                         period_col: str = "period", cut_col: str = "cut") -> DataFrame:
    """Repeat each row for every month-end with start month <= cut <= end
    month, never past ``as_of``; a null ``end`` means still open.  Rows whose
    end month precedes their start month produce nothing."""
    as_of_c = _date_lit(as_of)
    stop = as_of_c if end is None else F.least(F.coalesce(F.col(end), as_of_c), as_of_c)
    months = F.explode(month_starts(F.col(start), stop)).alias("_m")
    return (df.select("*", months)
              .withColumn(period_col, period_of("_m"))
              .withColumn(cut_col, F.last_day("_m"))
              .drop("_m"))
