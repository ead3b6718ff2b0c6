"""Cash book, consolidated from bank ledger lines, and the forecast of money still owed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.functions.common import MONEY, norm_text, zero_if_null
from creditflow.functions.dates import period_of
from creditflow.functions.numbers import parse_cash_amount
from creditflow.functions.parsing import parse_date_text
from creditflow.operators.calendar import _date_lit
from creditflow.operators.fx import monthly_rates, to_pen, with_monthly_rate


def parse_cash_amounts(rows: DataFrame) -> DataFrame:
    return rows.select("voucher", parse_cash_amount("inflow").alias("inflow"),
                       parse_cash_amount("outflow").alias("outflow"))


def parse_cash_dates(rows: DataFrame) -> DataFrame:
    return rows.select("voucher", "issued_text", parse_date_text("issued_text").alias("issued_on"))


def cash_book(rows: DataFrame, fx_daily: DataFrame) -> DataFrame:
    """Dated lines with a signed amount (inflow, else minus outflow), the
    period and the PEN amount at the month's rate."""
    r = rows.select("account", "voucher", "currency",
                    parse_date_text("issued_text").alias("issued_on"),
                    F.coalesce(parse_cash_amount("inflow"), F.lit(0)).alias("_in"),
                    F.coalesce(parse_cash_amount("outflow"), F.lit(0)).alias("_out"))
    r = r.where(F.col("issued_on").isNotNull())
    r = r.select("*", period_of("issued_on").alias("period"),
                 F.when(F.col("_in") != 0, F.col("_in")).otherwise(-F.col("_out")).cast(MONEY)
                 .alias("amount"))
    r = with_monthly_rate(r, F.col("period"), monthly_rates(fx_daily), "_rate")
    return r.select("account", "voucher", "issued_on", "period", "currency", "amount",
                    to_pen(F.col("amount"), F.col("currency"), F.col("_rate")).alias("amount_pen"))


def cash_forecast(normalized: DataFrame, loans: DataFrame, operations: DataFrame, fx_daily: DataFrame, as_of) -> DataFrame:
    """Money still owed at ``as_of`` by the month in which it falls due, for instalment loans and factoring.

    ``normalized`` is the normalised ledger with its raw columns, ``operations`` are platform operations by month with capital
    paid to date.  Payments after ``as_of`` do not count.  USD is converted item by item at the rate of that month, so
    the plan does not guess future rates."""
    cut = _date_lit(as_of)
    later = F.coalesce(F.col("paid_on") > cut, F.lit(False))
    paid = F.when(later, 0).otherwise(zero_if_null("capital_paid") + zero_if_null("interest_paid"))
    settled = F.coalesce(norm_text("status") == "paid", F.lit(False)) & ~later
    lending = (normalized.join(loans.where(F.col("disbursed_on") <= cut).select("loan_id"), "loan_id", "left_semi").where(~settled)
               .select(F.lit("lending").alias("book"), "currency", "due_on", (zero_if_null("principal") + zero_if_null("interest") - paid).alias("owed")))
    factoring = operations.where((F.col("period") == period_of(cut)) & (F.col("status") == "open")).select(
        F.lit("factoring"), "currency", F.coalesce("due_date", cut), zero_if_null("financed") - F.col("capital_paid"))
    items = with_monthly_rate(lending.union(factoring).where("owed > 0"), period_of(cut), monthly_rates(fx_daily))
    return (items.groupBy("book", period_of("due_on").alias("period"))
            .agg(F.count("*").alias("items"), F.sum(to_pen("owed", "currency", "rate")).cast(MONEY).alias("owed_pen")))
