"""Factoring portfolio panel: one row per operation and month-end.

Three origination channels feed it: platform requests (online), CRM-only
deals (offline) and deals the lender bought back (repurchase).  Each channel
produces the same columns so that the unified panel is a plain union.

Scale: panels are generated per operation with ``explode(sequence(...))``
(no month-by-operation product), payments are aggregated per operation and
month before they meet the panel, and everything that is looked up by
operation or debtor is joined before an operation's months are generated, so
the panel itself is neither shuffled nor sorted.  Party flags (new or recurrent debtor and seller) use grouped
minima, which pre-aggregate and so tolerate a debtor holding a large share
of all operations.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditflow.functions.common import MONEY, money, norm_text
from creditflow.functions.dates import local_date, period_of
from creditflow.functions.finance import (FACTORING_DPD_EDGES, FACTORING_PAR_THRESHOLDS,
                                          FACTORING_TERM_EDGES, accrue_interest, assign_band,
                                          range_labels)
from creditflow.functions.numbers import parse_rate
from creditflow.functions.text import clean_tax_id
from creditflow.operators.calendar import _date_lit, expand_active_months
from creditflow.operators.fx import monthly_rates, with_monthly_rate
from creditflow.operators.relational import union_tagged
from creditflow.operators.running import months_with_totals, running_steps
from creditflow.operators.windows import first_per_key_flags
from creditflow.session import store
from creditflow.plans.factoring import (decompose_payments, financed_amount, latest_notified_due_date,
                                        live_requests, parents_of_live, with_disbursement_date)

DEFAULT_AS_OF = dt.date(2025, 12, 31)
# From this period an operation whose capital is repaid to within one unit
# counts as closed, and notified payment dates replace the original due date.
POLICY_START_PERIOD = 202405
# Days past due above which a debtor with a court case is judicial.
JUDICIAL_DPD = 60

PANEL_COLUMNS = [
    "code", "channel", "period", "cut", "product", "debtor_tax_id", "debtor_name", "seller_tax_id",
    "seller_name", "currency", "disbursed_on", "disbursement_period", "due_date_original",
    "due_date", "due_date_changed", "financed", "term_days", "rate", "total_paid", "capital_paid",
    "interest_paid", "guarantee_paid", "balance", "invoice_unpaid", "status", "dpd", "dpd_band", "term_band",
    "exchange_rate", "financed_pen", "balance_pen", "disbursed_count", "disbursed_amount",
    "disbursed_amount_pen", "judicial",
]


def _lists(watch_lists: DataFrame, kind: str) -> DataFrame:
    return watch_lists.where(norm_text("list_type") == kind)


def with_listed_periods(ops: DataFrame, watch_lists: DataFrame) -> DataFrame:
    """Add the first periods in which each operation was listed as written off and as forgiven."""
    wo = (_lists(watch_lists, "write_off").where(F.col("code").isNotNull())
          .groupBy("code").agg(F.min("period").alias("_wo_period")))
    fg = (_lists(watch_lists, "forgiven").where(F.col("code").isNotNull())
          .groupBy("code").agg(F.min("period").alias("_fg_period")))
    # The lists grow with the book, so they carry no broadcast hint: the
    # planner broadcasts them only while their size estimate (bounded by the
    # files read) is under the broadcast threshold, else it shuffles.
    return ops.join(wo, "code", "left").join(fg, "code", "left")


def operation_status(panel: DataFrame, policy_start: int = POLICY_START_PERIOD) -> DataFrame:
    """Status of each operation-month, first match: closed in its closing
    month; closed once capital is repaid to within 1 (from the policy start);
    written off from its listed period; forgiven after its listed period;
    else open.  The operations went through :func:`with_listed_periods`."""
    closed_now = F.coalesce(F.col("period") == F.col("_closed_period"), F.lit(False))
    repaid = ((F.col("period") >= policy_start)
              & (F.abs(F.col("financed") - F.col("capital_paid")) < 1))
    status = (F.when(closed_now, "closed").when(repaid, "closed")
              .when(F.col("period") >= F.col("_wo_period"), "written_off")
              .when(F.col("period") > F.col("_fg_period"), "forgiven")
              .otherwise("open"))
    return panel.withColumn("status", status).drop("_wo_period", "_fg_period")


def days_past_due(cut="cut", due="due_date", status="status", as_of=DEFAULT_AS_OF) -> Column:
    """0 when closed or not yet due; else the days from due date to the cut
    (the as-of date inside the running month), floored at 0."""
    a = _date_lit(as_of)
    late = F.greatest(F.datediff(F.least(F.col(cut), a), F.col(due)), F.lit(0))
    return (F.when(F.col(status) == "closed", F.lit(0))
            .when(F.col(due) >= F.col(cut), F.lit(0))
            .otherwise(late)).cast("int")


def par_columns(panel: DataFrame, thresholds=FACTORING_PAR_THRESHOLDS) -> DataFrame:
    """For each threshold n: balance, PEN balance and a 0/1 count when DPD > n
    (n = 0 is named PAR1: DPD >= 1)."""
    cols = []
    for n in thresholds:
        name = "par1" if n == 0 else f"par{n}"
        late = F.col("dpd") > n
        cols += [F.when(late, F.col("balance")).otherwise(F.lit(0)).cast(MONEY).alias(name),
                 F.when(late, F.col("balance_pen")).otherwise(F.lit(0)).cast(MONEY).alias(f"{name}_pen"),
                 F.when(late, 1).otherwise(0).alias(f"{name}_count")]
    return panel.select("*", *cols)


def with_court_cases(ops: DataFrame, watch_lists: DataFrame) -> DataFrame:
    """Add the months in which each operation's debtor is listed with a court case; null without any."""
    cases = _lists(watch_lists, "judicial").where(F.col("debtor_tax_id").isNotNull()).groupBy(
        clean_tax_id("debtor_tax_id").alias("debtor_tax_id")).agg(F.collect_set("period").alias("_case_periods"))
    return ops.join(cases, "debtor_tax_id", "left")


def flag_judicial(panel: DataFrame, by_period: bool) -> DataFrame:
    """Judicial when the debtor has a court case and DPD > 60.  ``by_period``
    matches the case's own month; otherwise a case in any month counts."""
    cases = F.col("_case_periods")
    has_case = F.coalesce(F.array_contains(cases, F.col("period")), F.lit(False)) if by_period else cases.isNotNull()
    return panel.withColumn("judicial", has_case & (F.col("dpd") > JUDICIAL_DPD)).drop("_case_periods")


def _finish(panel: DataFrame, fx_daily: DataFrame, as_of, judicial_by_period: bool, originates: bool = True) -> DataFrame:
    """Status, DPD, bands, FX and origination columns shared by all channels.

    The operations went through :func:`with_listed_periods` and :func:`with_court_cases`."""
    p = operation_status(panel)
    p = p.withColumn("balance", F.when(F.col("status") == "closed", F.lit(0))
                     .otherwise(F.col("balance")).cast(MONEY))
    unpaid = F.greatest(F.col("invoice_net") - F.col("_collected"), F.lit(0))
    p = p.withColumn("invoice_unpaid", F.when(F.col("status") == "closed", F.lit(0)).otherwise(unpaid).cast(MONEY))
    p = p.withColumn("dpd", days_past_due(as_of=as_of))
    p = with_monthly_rate(p, "period", monthly_rates(fx_daily), "exchange_rate")

    def pen(c):
        return F.when(F.col("currency") == "USD", money(F.col(c) * F.col("exchange_rate"))).otherwise(F.col(c))
    first = F.col("period") == F.col("disbursement_period")
    count = F.when(first, 1).otherwise(0) if originates else F.lit(0)
    amount = (F.when(first, F.col("financed")).otherwise(F.lit(0)) if originates else F.lit(0)).cast(MONEY)
    p = p.select("*", pen("financed").alias("financed_pen"), pen("balance").alias("balance_pen"),
                 count.alias("disbursed_count"), amount.alias("disbursed_amount"))
    p = p.withColumn("disbursed_amount_pen", pen("disbursed_amount"))
    p = p.select("*", assign_band("dpd", FACTORING_DPD_EDGES, range_labels(FACTORING_DPD_EDGES)).alias("dpd_band"),
                 assign_band("term_days", FACTORING_TERM_EDGES, range_labels(FACTORING_TERM_EDGES)).alias("term_band"))
    p = flag_judicial(p, judicial_by_period)
    return par_columns(p.select(*PANEL_COLUMNS))


def online_panel(requests: DataFrame, headers: DataFrame, payments: DataFrame, notices: DataFrame,
                 watch_lists: DataFrame, fx_daily: DataFrame, deals: DataFrame | None = None,
                 as_of=DEFAULT_AS_OF) -> DataFrame:
    """Platform operations by month-end from disbursement to closure.

    Payments between disbursement and each cut are summed; the balance is the
    remaining capital reported by the latest payment, else the amount
    financed, and 0 once closed.  Months after a finished payment header's
    last payment are dropped.  From the policy start a notified payment date
    replaces the original due date.  The unpaid invoice amount is the net
    invoice minus everything collected, at least 0.
    """
    a = _date_lit(as_of)
    if deals is None:
        deals = requests.sparkSession.createDataFrame([], "auction_code string, disbursed_on date")
    live = live_requests(requests).join(parents_of_live(requests), "code", "left_anti")
    confirming = F.col("product") == "confirming"
    ops = with_disbursement_date(live, requests, deals).where(F.col("disbursed_on").isNotNull()).select(
        "code", "request_id", "product", "currency", "due_date", "disbursed_on", "invoice_net",
        clean_tax_id(F.when(confirming, F.col("company_tax_id")).otherwise(F.col("third_party_tax_id"))).alias("debtor_tax_id"),
        F.when(confirming, F.col("company_name")).otherwise(F.col("third_party_name")).alias("debtor_name"),
        clean_tax_id(F.when(confirming, F.col("third_party_tax_id")).otherwise(F.col("company_tax_id"))).alias("seller_tax_id"),
        F.when(confirming, F.col("third_party_name")).otherwise(F.col("company_name")).alias("seller_name"),
        financed_amount().alias("financed"), F.col("interest_rate").alias("rate"),
        F.when(F.datediff("due_date", "disbursed_on") < 0, F.col("quoted_term"))
         .otherwise(F.datediff("due_date", "disbursed_on")).alias("term_days"))

    h = headers.select("header_id", "request_id", (norm_text("status") == "finished").alias("_finished"))
    pay = decompose_payments(payments).join(h, "header_id").join(
        ops.select("request_id", "code", F.col("disbursed_on").alias("_start")), "request_id")
    pay = pay.where(F.col("paid_on").isNotNull() & (F.col("paid_on") >= F.col("_start")))
    # The closing date is the last payment on or after disbursement when a
    # finished header paid on or after it.  Both follow from two maxima per
    # request (any payment, payments under finished headers) compared with
    # the start, so they need neither the operations nor de-duplication (a
    # maximum ignores copies): one partial aggregate over raw payments.
    raw = (payments.select("header_id", local_date("paid_at").alias("paid_on"))
           .where(F.col("paid_on").isNotNull()).join(h, "header_id"))
    closes = raw.groupBy("request_id").agg(
        F.max("paid_on").alias("_last_any"),
        F.max(F.when(F.col("_finished"), F.col("paid_on"))).alias("_last_fin"))
    ops = ops.join(closes, "request_id", "left")
    ops = ops.withColumn("_closed_on", F.when(
        F.coalesce(F.col("_last_fin") >= F.col("disbursed_on"), F.lit(False)),
        F.col("_last_any"))).drop("_last_any", "_last_fin")
    ops = ops.withColumn("_closed_period", period_of("_closed_on"))
    notified = latest_notified_due_date(notices).select("code", F.col("notified_on").alias("_notified"))
    ops = with_court_cases(with_listed_periods(ops.join(notified, "code", "left"), watch_lists), watch_lists)
    ev = pay.select("code", period_of("paid_on").alias("period"), "paid_at", "new_capital",
                    F.col("total_paid"), F.coalesce("converted_amount", "total_paid").alias("_collected"), F.col("capital").alias("capital_paid"),
                    F.col("interest").alias("interest_paid"), F.col("guarantee").alias("guarantee_paid"))
    sums = ["total_paid", "_collected", "capital_paid", "interest_paid", "guarantee_paid"]
    ops = ops.join(running_steps(ev, ["code"], sums=sums, latest=["new_capital"], order="paid_at"), "code", "left")
    p = months_with_totals(ops, "disbursed_on", "_closed_on", a, sums=sums, latest=["new_capital"])
    p = p.select(*[c for c in p.columns if c not in sums + ["new_capital"]],
                 *[F.col(c).cast(MONEY).alias(c) for c in sums],
                 F.coalesce(F.col("new_capital"), F.col("financed")).cast(MONEY).alias("balance"))
    due = F.when((F.col("period") >= POLICY_START_PERIOD) & F.col("_notified").isNotNull(),
                 F.col("_notified")).otherwise(F.col("due_date"))
    p = p.select("*", F.lit("online").alias("channel"), F.col("due_date").alias("due_date_original"),
                 period_of("disbursed_on").alias("disbursement_period")).withColumn("due_date", due)
    p = p.withColumn("due_date_changed", ~F.col("due_date").eqNullSafe(F.col("due_date_original")))
    return _finish(p, fx_daily, as_of, judicial_by_period=True)


def crm_due_date(confirmed: Column, original: Column, invoice_count: Column) -> Column:
    """Confirmed due date when the operation has a single invoice date, or
    when it is later than the original; else the original."""
    single = F.coalesce(invoice_count <= 1, F.lit(False))
    return (F.when(confirmed.isNotNull() & single, confirmed)
            .when(confirmed.isNotNull() & (confirmed > original), confirmed)
            .otherwise(original))


def _crm_panel(deals: DataFrame, watch_lists: DataFrame, fx_daily: DataFrame, as_of, start_col: str,
               channel: str, originates: bool, whole_month_interest: bool = True,
               term_zero: bool = False) -> DataFrame:
    a = _date_lit(as_of)
    d = deals.select(
        F.trim("auction_code").alias("code"), "deal_id", "product",
        clean_tax_id("debtor_tax_id").alias("debtor_tax_id"), "debtor_name",
        clean_tax_id("seller_tax_id").alias("seller_tax_id"), "seller_name", "currency",
        F.col(start_col).alias("disbursed_on"), F.col("due_date").alias("due_date_original"),
        crm_due_date(F.col("confirmed_due_date"), F.col("due_date"), F.col("invoice_count")).alias("due_date"),
        "financed", "invoice_net", parse_rate("rate_text").alias("rate"),
        F.when(norm_text("stage") == "closed", local_date("closed_at")).alias("_closed_on"))
    d = d.where(F.col("disbursed_on").isNotNull())
    term = F.lit(0) if term_zero else F.datediff("due_date_original", "disbursed_on")
    d = d.select("*", term.alias("term_days"), period_of("_closed_on").alias("_closed_period"),
                 period_of("disbursed_on").alias("disbursement_period"))
    interest = accrue_interest("financed", "rate", "term_days", whole_months=whole_month_interest)
    d = d.withColumn("_interest", interest)
    d = with_court_cases(with_listed_periods(d, watch_lists), watch_lists)
    skel = expand_active_months(d, "disbursed_on", "_closed_on", a)
    at_close = F.coalesce(F.col("period") == F.col("_closed_period"), F.lit(False))
    guarantee = F.greatest(F.col("invoice_net") - F.col("financed") - F.coalesce("_interest", F.lit(0)), F.lit(0))
    p = skel.select(
        "*", F.lit(channel).alias("channel"),
        F.when(at_close, F.col("invoice_net")).otherwise(F.lit(0)).cast(MONEY).alias("total_paid"),
        F.when(at_close, F.col("financed")).otherwise(F.lit(0)).cast(MONEY).alias("capital_paid"),
        F.when(at_close, F.col("_interest")).otherwise(F.lit(0)).cast(MONEY).alias("interest_paid"),
        F.when(at_close, guarantee).otherwise(F.lit(0)).cast(MONEY).alias("guarantee_paid"),
        F.when(at_close, F.lit(0)).otherwise(F.col("financed")).cast(MONEY).alias("balance"))
    p = p.select("*", F.col("total_paid").alias("_collected"),
                 (~F.col("due_date").eqNullSafe(F.col("due_date_original"))).alias("due_date_changed"))
    return _finish(p, fx_daily, as_of, judicial_by_period=False, originates=originates)


def _one_deal_per_code(deals: DataFrame) -> DataFrame:
    """If any deal of a code is closed, its deals in other stages are
    superseded; then keep the smallest deal id per code."""
    d = deals.where(F.col("auction_code").isNotNull()).withColumn("_code", F.trim("auction_code"))
    # One grouped aggregate picks the kept deal: the smallest closed deal id
    # when the code has a closed deal, else the smallest deal id.
    first = d.groupBy("_code").agg(F.coalesce(
        F.min(F.when(norm_text("stage") == "closed", F.col("deal_id"))),
        F.min("deal_id")).alias("deal_id"))
    return d.join(first, ["_code", "deal_id"]).drop("_code")


def offline_panel(deals: DataFrame, watch_lists: DataFrame, fx_daily: DataFrame,
                  requests: DataFrame | None = None, as_of=DEFAULT_AS_OF,
                  elsewhere: DataFrame | None = None) -> DataFrame:
    """CRM-only operations from disbursement month to cancellation month.

    The balance is the amount financed until the cancellation month, where it
    is 0 and capital, interest (whole 30-day months) and the guarantee
    returned (collected minus principal minus interest, floored at 0) are
    booked.  The collected amount is the invoice's net amount.  Operations
    whose ``code`` is in ``elsewhere`` are left out.
    """
    d = deals.where(F.col("pipeline").isin("factoring", "confirming")
                    & norm_text("stage").isin("disbursed", "closed")
                    & (F.length(F.trim("deal_name")) > 10))
    d = _one_deal_per_code(d)
    if requests is not None:
        d = d.join(requests.select(F.col("code").alias("auction_code")), "auction_code", "left_anti")
    if elsewhere is not None:
        d = d.join(elsewhere, F.trim("auction_code") == elsewhere["code"], "left_anti")
    return _crm_panel(d, watch_lists, fx_daily, as_of, "disbursed_on", "offline", originates=True)


def repurchase_panel(deals: DataFrame, watch_lists: DataFrame, fx_daily: DataFrame,
                     as_of=DEFAULT_AS_OF) -> DataFrame:
    """Operations bought back by the lender: start at the purchase date, term
    0, and no originations (neither count nor amount)."""
    d = deals.where((F.col("pipeline") == "compra_interna") & F.col("auction_code").isNotNull())
    d = d.withColumn("_start", F.coalesce("purchased_on", "disbursed_on"))
    d = _one_deal_per_code(d)
    return _crm_panel(d, watch_lists, fx_daily, as_of, "_start", "repurchase", originates=False,
                      term_zero=True)


def unified_panel(online: DataFrame, offline: DataFrame | Callable[[DataFrame], DataFrame], repurchased: DataFrame,
                  columns: list[str] | None = None) -> DataFrame:
    """Tagged union of the channels.  Offline codes present in another
    channel are dropped (online and repurchase rows may share a code).  New
    and recurrent debtors and sellers are renumbered over operation-months by
    cut and disbursement date; rows without code or disbursement period go.

    ``offline`` is a panel, or a function that makes it without the operations whose ``code`` is in a given
    table.  The function is cheaper: it can drop them before their months are generated.

    With ``columns`` only these are computed and stored, and parties are not renumbered."""
    # The panels feed the duplicate test and two party aggregates; they are
    # stored once, as Parquet, so the channel panels (and their payment
    # shuffles) are computed once and each consumer reads its own columns.
    def stored(channels: list[DataFrame], name: str) -> DataFrame:
        if columns is not None:
            needed = list(dict.fromkeys(["code", "channel", "disbursement_period", *columns]))
            channels = [c.select([n for n in needed if n in c.columns]) for c in channels]
        u = store(union_tagged(channels), name)
        return u.where(F.col("code").isNotNull() & F.col("disbursement_period").isNotNull())

    others = stored([online, repurchased], "factoring-panel")
    codes = others.select("code").distinct()
    offline = offline(codes) if callable(offline) else offline.join(codes, "code", "left_anti").select(offline.columns)
    u = union_tagged([others, stored([offline], "offline-factoring-panel")])
    if columns is not None:
        return u.select(columns)
    order = ["period", "disbursed_on", "code", "channel"]
    u = first_per_key_flags(u, {"_first_debtor": "debtor_tax_id", "_first_seller": "seller_tax_id"}, order, "code")
    originating = F.col("disbursed_count") == 1

    def flags(first, name):
        return [F.when(originating & F.col(first), 1).otherwise(0).alias(f"new_{name}"),
                F.when(originating & ~F.col(first), 1).otherwise(0).alias(f"recurrent_{name}")]
    return u.select(*[c for c in u.columns if not c.startswith("_first")],
                    *flags("_first_debtor", "debtors"), *flags("_first_seller", "sellers"))
