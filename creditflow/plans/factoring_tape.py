"""Factoring loan tape: per-operation economics, bullet schedule, payments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.functions.common import MONEY, money, norm_text
from creditflow.functions.dates import local_date, period_of
from creditflow.functions.finance import accrue_interest, implied_days
from creditflow.operators.fx import monthly_rates, to_pen, with_monthly_rate
from creditflow.plans.factoring import (decompose_payments, financed_amount, live_requests, parents_of_live,
                                        with_parties)


def term_days(due="due_date", disbursed_at="disbursed_at") -> F.Column:
    return F.datediff(F.col(due), local_date(disbursed_at))


def accrued_interest(requests: DataFrame) -> DataFrame:
    """Interest over the term of each live operation, with fractional and
    with whole 30-day months.  A negative term falls back to the quoted one."""
    live = live_requests(requests).where(F.col("disbursed_at").isNotNull()
                                         & F.col("due_date").isNotNull())
    d = term_days()
    days = F.when(d < 0, F.col("quoted_term")).otherwise(d)
    live = live.select("code", days.cast("int").alias("days"), financed_amount().alias("_p"),
                       "interest_rate")
    return live.select("code", "days",
                       accrue_interest("_p", "interest_rate", "days").alias("interest"),
                       accrue_interest("_p", "interest_rate", "days", whole_months=True)
                       .alias("interest_whole"))


def imply_dates(requests: DataFrame) -> DataFrame:
    """Days implied by financing cost, principal and rate, and the date they
    lead to from disbursement (used when the closure date is unreliable)."""
    live = live_requests(requests).where(
        F.col("disbursed_at").isNotNull() & (F.col("financing_total") > 0) & (F.col("interest_rate") > 0))
    days = implied_days("financing_total", "financing_cost", "interest_rate")
    out = live.select("code", local_date("disbursed_at").alias("_start"), days.alias("days"))
    return out.select("code", "days", F.date_add("_start", F.col("days")).alias("implied_on"))


def factoring_waterfall(requests: DataFrame) -> DataFrame:
    """Withholding, financing share, cost, structuring fee, warranty and
    refund of each live operation whose advance does not exceed principal."""
    r = live_requests(requests).where(
        (F.col("advance") <= F.col("financing_total")) & F.col("disbursed_at").isNotNull()
        & F.col("due_date").isNotNull())
    r = r.select("*", term_days().alias("days"))
    n, p = F.col("invoice_net"), F.col("financing_total")
    share = F.least(F.try_divide(p.cast("double"), n.cast("double")), F.lit(1.0))
    r = r.select(
        "*", (F.col("invoice_nominal") - n).cast(MONEY).alias("withholding"),
        share.alias("financing_share"),
        F.try_divide(F.col("advance").cast("double"), p.cast("double")).alias("advance_share"),
        accrue_interest(p, "interest_rate", "days").alias("cost"),
        (p - F.col("advance")).cast(MONEY).alias("fee"))
    confirming = F.col("product") == "confirming"
    warranty = F.when(confirming, F.lit(0)).otherwise(
        F.greatest(n - F.col("advance") - F.col("fee") - F.col("cost"), F.lit(0))).cast(MONEY)
    r = r.select("*", warranty.alias("warranty"))
    refund = F.when(confirming, F.lit(0)).otherwise(F.col("warranty") - F.col("cost")).cast(MONEY)
    return r.select("code", "days", "withholding", "financing_share", "advance_share", "cost", "fee",
                    "warranty", refund.alias("refund"),
                    money(n.cast("double") * F.col("financing_share")).alias("published_principal"),
                    "due_date", "financing_total")


def tape_schedule(waterfall: DataFrame) -> DataFrame:
    """One bullet repayment per operation: principal + interest + warranty."""
    return waterfall.select(
        "code", "due_date", F.col("financing_total").alias("principal"),
        F.col("cost").alias("interest"), "warranty", "fee",
        (F.col("financing_total") + F.col("cost") + F.col("warranty")).cast(MONEY).alias("amount"))


def tape_payments(payments: DataFrame, headers: DataFrame, requests: DataFrame,
                  fx_daily: DataFrame, period: int) -> DataFrame:
    """Payments up to ``period`` with capital, interest and guarantee in the
    operation currency, and their PEN value at the payment month's rate."""
    d = decompose_payments(payments, variant="tape")
    d = d.where(F.col("paid_on").isNotNull() & (period_of("paid_on") <= period))
    h = headers.select("header_id", "request_id")
    r = requests.select("request_id", "code", F.col("currency").alias("_op_currency"))
    j = d.drop("currency").join(h, "header_id").join(r, "request_id")
    j = j.select("*", (F.col("capital") + F.col("interest") + F.col("guarantee")).cast(MONEY)
                 .alias("amount"))
    j = with_monthly_rate(j, period_of("paid_on"), monthly_rates(fx_daily), "_rate")
    return j.select("payment_id", "code", "paid_on", "capital", "interest", "guarantee", "amount",
                    to_pen(F.col("amount"), F.col("_op_currency"), F.col("_rate")).alias("amount_pen"))


def investor_fees(requests: DataFrame, payouts: DataFrame, fx_daily: DataFrame) -> DataFrame:
    """Success fee and withheld tax of each operation that paid its investors, with PEN
    amounts at the rate of the month of the last payout.  Cancelled operations are left out."""
    paid = payouts.groupBy("request_id").agg(
        F.max("currency").alias("currency"), period_of(F.max("paid_on")).alias("paid_period"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast(MONEY).alias(c) for c in ("success_fee", "withheld_tax")])
    live = requests.where(norm_text("status") != "cancelled").select("request_id", "code")
    r = with_monthly_rate(live.join(paid, "request_id"), "paid_period", monthly_rates(fx_daily), "_rate")
    return r.select("code", "currency", "paid_period", "success_fee", "withheld_tax",
                    *[to_pen(F.col(c), F.col("currency"), F.col("_rate")).cast(MONEY).alias(f"{c}_pen")
                      for c in ("success_fee", "withheld_tax")])


def tape_loans(requests: DataFrame, headers: DataFrame, payments: DataFrame, fx_daily: DataFrame,
               period: int) -> DataFrame:
    """State of each operation sold to investors and disbursed by ``period``.

    Operations come from finished auctions and confirmed direct sales; a
    split one is represented by its children.  CLOSED when it has a finished
    payment header and its last payment of all falls in or before the period,
    else CURRENT.  Principal, fees, warranty, interest and
    collateral (the net invoice) are in PEN at the disbursement month's rate;
    outstanding principal and interest only for CURRENT.  Maturity is the
    start plus the days implied by the financing cost; DPD is the period's
    month-end minus maturity, floored at 0, and 0 when CLOSED.
    """
    from creditflow.functions.dates import period_cut
    w = factoring_waterfall(requests)
    sold = (((norm_text("sale_type") == "auction") & (norm_text("auction_status") == "finished"))
            | ((norm_text("sale_type") == "direct") & (norm_text("auction_status") == "confirmed")))
    base = with_parties(live_requests(requests).where(sold)).join(
        parents_of_live(requests), "code", "left_anti").select(
        "code", "request_id", "product", "currency", "debtor_tax_id",
        local_date("disbursed_at").alias("start_on"), "invoice_net", "advance", "commission",
        "interest_rate")
    base = base.where(F.col("start_on").isNotNull() & (period_of("start_on") <= period))
    implied = imply_dates(requests).select("code", F.col("implied_on").alias("implied_maturity"))
    j = base.join(w.select("code", "days", "cost", "fee", "warranty", "financing_total", "due_date"), "code")
    j = j.join(implied, "code", "left")
    cut = period_cut(F.lit(period))
    pays = (decompose_payments(payments, variant="tape").select("header_id", "paid_on", "capital")
            .join(headers.select("header_id", "request_id"), "header_id"))
    fin = headers.where(norm_text("status") == "finished").select("request_id").distinct()
    paid = pays.groupBy("request_id").agg(
        F.max("paid_on").alias("closed_on"),
        F.sum(F.when(F.col("paid_on") <= cut, F.col("capital"))).alias("_capital"))
    j = j.join(paid, "request_id", "left").join(fin.withColumn("_fin", F.lit(True)), "request_id", "left")
    status = F.when(F.coalesce(F.col("_fin"), F.lit(False)) & F.coalesce(F.col("closed_on") <= cut, F.lit(False)),
                    "CLOSED").otherwise("CURRENT")
    j = j.withColumn("status", status)
    maturity = F.coalesce(F.col("implied_maturity"), F.col("due_date"))
    dpd = F.when(F.col("status") == "CLOSED", F.lit(0)).otherwise(
        F.greatest(F.datediff(cut, maturity), F.lit(0)))
    j = with_monthly_rate(j, period_of("start_on"), monthly_rates(fx_daily), "_rate")

    def pen(c):
        return to_pen(F.col(c).cast(MONEY), F.col("currency"), F.col("_rate"))
    current = F.col("status") == "CURRENT"
    outstanding = F.greatest(F.col("financing_total") - F.coalesce("_capital", F.lit(0)), F.lit(0)).cast(MONEY)
    return j.select(
        "code", "product", "currency", "status", "start_on", maturity.alias("maturity_on"),
        F.when(~current, F.col("closed_on")).alias("closed_on"), "days",
        F.col("interest_rate").alias("rate"), pen("financing_total").alias("principal_pen"),
        pen("fee").alias("fees_pen"), pen("commission").alias("commission_pen"),
        pen("warranty").alias("warranty_pen"), pen("cost").alias("interest_pen"),
        pen("invoice_net").alias("collateral_pen"),
        F.when(current, to_pen(outstanding, F.col("currency"), F.col("_rate"))).otherwise(F.lit(0))
         .cast(MONEY).alias("outstanding_principal_pen"),
        F.when(current, pen("cost")).otherwise(F.lit(0)).cast(MONEY).alias("outstanding_interest_pen"),
        dpd.cast("int").alias("dpd"), "debtor_tax_id")


def tape_controls(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Per-loan checks (total paid, payment count) and the bundle's control
    totals as metric rows, both computed from the final tables."""
    paid = payments.groupBy("code").agg(F.sum("amount_pen").alias("_paid"), F.count("*").alias("_n"))
    j = loans.join(paid, "code", "left")
    one = j.agg(
        F.count("*").cast("double").alias("loans"),
        F.countDistinct("debtor_tax_id").cast("double").alias("customers"),
        F.count(F.when(F.col("status") == "CLOSED", 1)).cast("double").alias("closed"),
        F.count(F.when(F.col("dpd") > 90, 1)).cast("double").alias("over_90"),
        F.coalesce(F.sum("_paid"), F.lit(0)).cast("double").alias("repaid"),
        F.coalesce(F.sum("principal_pen"), F.lit(0)).cast("double").alias("principal_issued"),
        F.coalesce(F.sum("outstanding_principal_pen"), F.lit(0)).cast("double").alias("principal_remaining"),
        F.coalesce(F.sum("outstanding_interest_pen"), F.lit(0)).cast("double").alias("interest_remaining"),
        F.lit(0.0).alias("discounts"), F.lit(0.0).alias("fees"))
    metrics = ["loans", "customers", "closed", "over_90", "repaid", "principal_issued",
               "principal_remaining", "interest_remaining", "discounts", "fees"]
    return one.unpivot([], metrics, "metric", "value")
