"""Commercial reports over platform originations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditflow.functions.common import MONEY, money, norm_text
from creditflow.functions.dates import local_date, period_of, working_day_number
from creditflow.functions.numbers import parse_rate
from creditflow.operators.calendar import month_spine, month_starts
from creditflow.operators.fx import convert_currency, monthly_rates
from creditflow.operators.windows import number_within_buckets, top_per_group
from creditflow.plans.factoring import (crm_only_deals, financed_amount, live_requests, parents_of_live,
                                        with_parties)


def disbursed(requests: DataFrame) -> DataFrame:
    """Live requests with a disbursement instant, with local date, period and
    repaired party ids."""
    r = live_requests(requests).where(F.col("disbursed_at").isNotNull())
    r = with_parties(r)
    return r.select("*", local_date("disbursed_at").alias("disbursed_on"),
                    period_of(local_date("disbursed_at")).alias("period"),
                    financed_amount().alias("financed"))


def origination_report(requests: DataFrame) -> DataFrame:
    """Operations, amount financed and commission per month and currency."""
    return disbursed(requests).groupBy("period", "currency").agg(
        F.count("*").alias("operations"), F.sum("financed").cast(MONEY).alias("financed"),
        F.sum("commission").cast(MONEY).alias("commission"))


def currency_mix(origination: DataFrame) -> DataFrame:
    """Monthly financed amount per currency plus an 'ALL' margin row, with
    each currency's share of the month."""
    total = origination.groupBy("period").agg(F.sum("financed").cast(MONEY).alias("financed"))
    by = origination.select("period", "currency", "financed")
    rows = by.unionByName(total.select("period", F.lit("ALL").alias("currency"), "financed"))
    month_total = F.sum(F.when(F.col("currency") != "ALL", F.col("financed"))).over(
        Window.partitionBy("period"))
    share = F.when(F.col("currency") == "ALL", F.lit(1.0)).otherwise(
        F.try_divide(F.col("financed").cast("double"), month_total.cast("double")))
    return rows.select("period", "currency", "financed", share.alias("share"))


def annual_kpis(requests: DataFrame) -> DataFrame:
    """By disbursement year: distinct debtors and sellers, operations, mean
    term, invoices and mean rate."""
    r = disbursed(requests)
    return r.groupBy(F.year("disbursed_on").alias("year")).agg(
        F.countDistinct("debtor_tax_id").alias("debtors"),
        F.countDistinct("seller_tax_id").alias("sellers"),
        F.count("*").alias("operations"),
        F.avg(F.datediff("due_date", "disbursed_on")).alias("mean_term"),
        F.sum("invoice_count").cast("bigint").alias("invoices"),
        F.avg("interest_rate").alias("mean_rate"))


def new_recurrent_sellers(requests: DataFrame) -> DataFrame:
    """Each seller's operations numbered by disbursement; the first is new."""
    r = disbursed(requests)
    out = number_within_buckets(r, "seller_tax_id", [F.col("disbursed_at"), F.col("code")],
                                F.to_date("disbursed_at"))
    kind = F.when(F.col("seq") == 1, "new").otherwise("recurrent")
    return out.select("code", "seller_tax_id", F.col("seq").cast("int").alias("seq"), kind.alias("kind"))


def _debtor_month_sums(requests: DataFrame) -> DataFrame:
    return disbursed(requests).groupBy("period", "debtor_tax_id").agg(
        F.sum("financed").cast(MONEY).alias("financed"))


def top_exposures(requests: DataFrame, period: int, k: int = 10) -> DataFrame:
    """The ``k`` debtors with most financed in ``period``; ties go to the
    smaller id.  Rank 1 is the largest."""
    sums = _debtor_month_sums(requests).where(F.col("period") == period)
    top = top_per_group(sums, ["period"], [F.col("financed").desc(), F.col("debtor_tax_id").asc()], k)
    return top.select("debtor_tax_id", "financed", F.col("rank").cast("int").alias("rank"))


def top_debtors_per_month(requests: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` largest debtors of every month with disbursements."""
    sums = _debtor_month_sums(requests)
    top = top_per_group(sums, ["period"], [F.col("financed").desc(), F.col("debtor_tax_id").asc()], k)
    return top.select("period", F.col("rank").cast("int").alias("rank"), "debtor_tax_id", "financed")


def operation_closures(requests: DataFrame, headers: DataFrame, payments: DataFrame) -> DataFrame:
    """Closing date of each request: the latest local payment date under a
    finished payment header."""
    h = headers.where(norm_text("status") == "finished").select("header_id", "request_id")
    p = payments.select("header_id", "payment_id", local_date("paid_at").alias("paid_on"))
    return (p.join(h, "header_id").groupBy("request_id").agg(F.max("paid_on").alias("closed_on")))


def monthly_stock(requests: DataFrame, headers: DataFrame, payments: DataFrame,
                  start=dt.date(2019, 1, 1), end=dt.date(2025, 12, 31)) -> DataFrame:
    """Operations in stock at each month-end: opened by then and not yet
    closed, or opened and closed within the month.

    Each operation generates exactly its stock months, so the work is linear
    in operation-months rather than operations times months.
    """
    r = disbursed(requests).select("request_id", "disbursed_on", "financed")
    r = r.join(operation_closures(requests, headers, payments), "request_id", "left")
    same = F.trunc("closed_on", "MM") == F.trunc("disbursed_on", "MM")
    stop = (F.when(F.col("closed_on").isNull(), F.lit(end))
             .when(same, F.col("closed_on"))
             .otherwise(F.add_months(F.col("closed_on"), -1)))
    stop = F.least(stop, F.lit(end))
    first = F.greatest(F.col("disbursed_on"), F.lit(start))
    months = r.select("financed", F.explode(month_starts(first, stop)).alias("m"))
    g = months.groupBy(period_of("m").alias("period")).agg(
        F.count("*").alias("operations"), F.sum("financed").cast(MONEY).alias("financed"))
    spine = month_spine(requests.sparkSession, start, end).select("period")
    out = spine.join(g, "period", "left")
    return out.select("period", F.coalesce("operations", F.lit(0)).cast("bigint").alias("operations"),
                      F.coalesce("financed", F.lit(0)).cast(MONEY).alias("financed"))


def concentration(panel: DataFrame, party: str = "debtor_tax_id", ns=(1, 5, 10, 20)) -> DataFrame:
    """Balance held by the top 1, 5, 10 and 20 parties in each month, beside
    the month's total and each share.  Balances are first summed per party
    and month (pre-aggregated), so only party-month rows are ranked."""
    sums = (panel.where(F.col("balance") > 0).groupBy("period", party)
            .agg(F.sum("balance_pen").alias("_b")))
    k = max(ns)
    w = Window.partitionBy("period").orderBy(F.col("_b").desc(), F.col(party).asc())
    ranked = sums.withColumn("_rk", F.row_number().over(w))
    total = sums.groupBy("period").agg(F.sum("_b").cast(MONEY).alias("total"), F.count("*").alias("parties"))
    top = ranked.where(F.col("_rk") <= k).groupBy("period").agg(
        *[F.sum(F.when(F.col("_rk") <= n, F.col("_b")).otherwise(0)).cast(MONEY).alias(f"top{n}") for n in ns])
    j = total.join(top, "period", "left")
    return j.select("period", "parties", "total", *[f"top{n}" for n in ns],
                    *[F.try_divide(F.col(f"top{n}").cast("double"), F.col("total").cast("double"))
                      .alias(f"share_top{n}") for n in ns])


def exposure_by_segment(requests: DataFrame, companies: DataFrame, bureau: DataFrame | None = None) -> DataFrame:
    """Open exposure (amount financed of disbursed, not yet finished
    operations) by the debtor's company-ranking band, bureau rating, sector
    group and economic group, with default labels for the unranked, unrated
    and ungrouped.  One grouping-sets aggregate: one row per dimension,
    segment and currency."""
    from creditflow.functions.finance import RANKING_EDGES
    from creditflow.plans.companies import NO_SECTOR, latest_company, with_sector_group
    open_ops = with_parties(requests.where(F.col("status") == "disbursed"))
    open_ops = open_ops.select("code", "debtor_tax_id", "currency", financed_amount().alias("financed"))
    comp = with_sector_group(latest_company(companies)).select(
        F.col("tax_id").alias("debtor_tax_id"), "ranking", "sector_group", "economic_group")
    j = open_ops.join(comp, "debtor_tax_id", "left")
    if bureau is not None:
        j = j.join(bureau.select(F.col("tax_id").alias("debtor_tax_id"), "rating"), "debtor_tax_id", "left")
    else:
        j = j.withColumn("rating", F.lit(None).cast("string"))
    band = F.when(F.coalesce(F.col("ranking"), F.lit(0)) <= 0, "unranked")
    prev = 0
    for e in RANKING_EDGES[1:]:
        band = band.when(F.col("ranking") <= e, f"{prev + 1}-{e}")
        prev = e
    band = band.otherwise(f">{RANKING_EDGES[-1]}")
    j = j.select("financed", "currency", "debtor_tax_id", band.alias("ranking_band"),
                 F.coalesce("rating", F.lit("unrated")).alias("rating"),
                 F.coalesce("sector_group", F.lit(NO_SECTOR)).alias("sector_group"),
                 F.coalesce(F.trim("economic_group"), F.lit("no group")).alias("economic_group"))
    dims = ["ranking_band", "rating", "sector_group", "economic_group"]
    g = j.groupingSets([["currency", d] for d in dims], "currency", *dims).agg(
        F.sum("financed").cast(MONEY).alias("exposure"), F.countDistinct("debtor_tax_id").alias("debtors"),
        F.count("*").alias("operations"))
    dim = None
    seg = None
    for d in dims:
        cond = F.col(d).isNotNull()
        dim = F.when(cond, F.lit(d)) if dim is None else dim.when(cond, F.lit(d))
        seg = F.when(cond, F.col(d)) if seg is None else seg.when(cond, F.col(d))
    return g.select(dim.alias("dimension"), seg.alias("segment"), "currency", "exposure", "debtors", "operations")


# Funding-cost factor per 30 days used to charge the lender's own cost of
# funds against an operation, rounded to this many decimals before use.
FUNDING_COST_MONTHLY = 1.0095
FUNDING_FACTOR_DECIMALS = 2
# Disbursements before this date accrue from the auction close.
AUCTION_CLOSE_ACCRUAL_UNTIL = dt.date(2024, 10, 1)


def operation_profitability(requests: DataFrame, deals: DataFrame, fx_daily: DataFrame,
                            discounts: DataFrame | None = None) -> DataFrame:
    """Projected interest, net interest after discount, result (net interest
    plus commission), profit after the cost of funds and the all-in monthly
    rate of each platform operation and of each that only the CRM knows.
    Amounts are also in PEN at the disbursement month's rate."""
    online = disbursed(requests).join(parents_of_live(requests), "code", "left_anti")
    start = F.when(F.col("disbursed_on") < F.lit(AUCTION_CLOSE_ACCRUAL_UNTIL),
                   F.coalesce(local_date("closed_at"), F.col("disbursed_on"))).otherwise(F.col("disbursed_on"))
    columns = ["code", "period", "product", "currency", "financed", "commission"]
    online = online.select(F.lit("platform").alias("channel"), *columns, "interest_rate",
                           F.datediff("due_date", start).alias("days"))
    kept = crm_only_deals(requests, deals).groupBy("code").agg(F.min_by(F.struct(
        "product", "currency", "financed", "commission", "rate_text", "disbursed_on", "due_date"), "deal_id").alias("d"))
    offline = kept.select("code", "d.*").where(F.col("disbursed_on").isNotNull()).withColumn(
        "period", period_of("disbursed_on")).select(
        F.lit("crm").alias("channel"), *columns, parse_rate("rate_text").alias("interest_rate"),
        F.datediff("due_date", "disbursed_on").alias("days"))
    r = online.unionByName(offline)
    if discounts is not None:
        r = r.join(discounts.select("code", "discount"), "code", "left")
    else:
        r = r.withColumn("discount", F.lit(None).cast("double"))
    disc = F.coalesce(F.col("discount"), F.lit(0.0))
    p = F.col("financed").cast("double")
    d = F.col("days")
    commission = F.coalesce("commission", F.lit(0)).cast("double")
    interest = p * (F.pow(1 + F.col("interest_rate"), d / 30.0) - 1)
    factor = F.round(F.pow(F.lit(FUNDING_COST_MONTHLY), d / 30.0) - 1, FUNDING_FACTOR_DECIMALS)
    result = interest * (1 - disc) + commission
    profit = result - factor * p * (1 - disc)
    all_in = F.when(d > 0, F.pow(1 + F.try_divide(commission, p), 30.0 / d) - 1 + F.col("interest_rate"))
    r = r.select("code", "channel", "period", "product", "currency", "financed", "days", "interest_rate",
                 money(interest).alias("projected_interest"),
                 money(interest * (1 - disc)).alias("net_interest"), "commission",
                 money(result).alias("result"), money(profit).alias("profit"), all_in.alias("all_in_rate"))
    return convert_currency(r, PROFITABILITY_AMOUNTS, "currency", "period", monthly_rates(fx_daily))


PROFITABILITY_AMOUNTS = ["financed", "projected_interest", "net_interest", "commission", "result", "profit"]


def profitability_totals(profitability: DataFrame) -> DataFrame:
    """PEN totals of the profitability table by disbursement month and product."""
    return profitability.groupBy("period", "product").agg(
        F.count("*").alias("operations"),
        *[F.sum(f"{c}_pen").cast(MONEY).alias(f"{c}_pen") for c in PROFITABILITY_AMOUNTS])


def debtor_position(requests: DataFrame, headers: DataFrame, bids: DataFrame, payouts: DataFrame,
                    deals: DataFrame, as_of=dt.date(2025, 12, 31), debtor: str | None = None) -> DataFrame:
    """Unpaid operations (those with a payment in progress): investors' winning bids minus
    the capital repaid to them, with days past due against the seller's due date and
    against the latest date that the debtor confirmed.  ``debtor`` is a tax id."""
    from creditflow.operators.calendar import _date_lit
    a = _date_lit(as_of)
    unpaid = headers.where(norm_text("status") == "in_progress").select("request_id")
    won = bids.where(norm_text("status") == "won").groupBy("request_id").agg(F.sum("amount").alias("_invested"))
    repaid = payouts.groupBy("request_id").agg(F.sum("capital").alias("_repaid"))
    confirmed = (deals.where(F.col("auction_code").isNotNull()).groupBy(F.col("auction_code").alias("code"))
                 .agg(F.max("confirmed_due_date").alias("debtor_due_on")))
    r = with_parties(requests.where(F.col("status").isin("disbursed", "finished")))
    if debtor is not None:
        r = r.where(F.col("debtor_tax_id") == debtor)
    r = (r.join(unpaid, "request_id", "left_semi").join(won, "request_id", "left")
         .join(repaid, "request_id", "left").join(confirmed, "code", "left"))

    def total(name):
        return F.coalesce(F.col(name), F.lit(0)).cast(MONEY)

    def late(day):
        return F.when(F.col(day).isNotNull(), F.greatest(F.datediff(a, F.col(day)), F.lit(0)))

    return r.select("code", "debtor_tax_id", "currency", total("_invested").alias("invested"),
                    total("_repaid").alias("repaid"), (total("_invested") - total("_repaid")).cast(MONEY).alias("balance"),
                    F.col("due_date").alias("seller_due_on"), "debtor_due_on",
                    late("due_date").alias("seller_dpd"), late("debtor_due_on").alias("debtor_dpd"))


def collection_times(requests: DataFrame, headers: DataFrame, payments: DataFrame, holidays=()) -> DataFrame:
    """Working days from disbursement to first payment, by disbursement month.

    The first payment is the earliest on or after the disbursement day whose header is not cancelled."""
    operations = requests.where(F.col("status").isin("disbursed", "finished") & F.col("disbursed_at").isNotNull()).select(
        "request_id", local_date("disbursed_at").alias("disbursed_on"))
    paid = (payments.select("header_id", local_date("paid_at").alias("paid_on"))
            .join(headers.where(norm_text("status") != "cancelled").select("header_id", "request_id"), "header_id")
            .join(operations, "request_id").where(F.col("paid_on") >= F.col("disbursed_on"))
            .groupBy("request_id").agg(F.min("paid_on").alias("paid_on")))
    days = working_day_number("paid_on", holidays) - working_day_number("disbursed_on", holidays)
    return (operations.join(paid, "request_id", "left").withColumn("days", days)
            .groupBy(period_of("disbursed_on").alias("period"))
            .agg(F.count("*").alias("operations"), F.count("days").alias("paid"), F.avg("days").alias("mean_days"),
                 F.percentile("days", F.lit(0.5)).alias("median_days"), F.max("days").alias("max_days")))


def transpose_metrics(df: DataFrame, period: str, metrics: list[str]) -> DataFrame:
    """Monthly table as one row per metric and one column per month, from the first to the last (yyyyMM).

    Months that ``df`` lacks are columns of nulls, so a gap in the data shows."""
    first, last = df.agg(F.min(period), F.max(period)).first()
    months = [] if first is None else [100 * (m // 12) + m % 12 + 1 for m in
                                       range(first // 100 * 12 + first % 100 - 1, last // 100 * 12 + last % 100)]
    long = df.unpivot(period, [F.col(m).cast("double").alias(m) for m in metrics], "metric", "value")
    return long.groupBy("metric").pivot(period, months).agg(F.first("value"))
