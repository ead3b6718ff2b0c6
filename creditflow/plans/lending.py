"""Instalment lending: the monthly panel and everything derived from it.

The panel has one row per loan and month-end from disbursement to finish.
Running totals at each month-end and the next unpaid due date are computed
without the loan-by-cut product of the ledger: every ledger row is assigned
to one month bucket, buckets are aggregated per loan and month, and a window
over the loan's months turns them into running sums (payments) and a reverse
running minimum (unpaid due dates).  Work is linear in ledger rows plus panel
rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditflow.functions.common import MONEY, money, norm_text, zero_if_null
from creditflow.functions.dates import add_periods, latest_cut_on_or_before, period_of
from creditflow.functions.finance import (LENDING_DPD_EDGES, TAPE_DPD_EDGES, WRITE_OFF_DPD,
                                          assign_band, provision_class, range_labels)
from creditflow.operators.calendar import _date_lit, expand_active_months
from creditflow.operators.fx import convert_currency, monthly_rates
from creditflow.plans.ledger import current_ledger

DEFAULT_AS_OF = dt.date(2025, 12, 31)


def lending_panel(loans: DataFrame, ledger: DataFrame, as_of=DEFAULT_AS_OF, since: dt.date | None = None) -> DataFrame:
    """One row per loan and month-end with payments to date, balance and DPD.

    * Cuts run from the disbursement month through the earlier of the finish
      month and the ``as_of`` month.
    * ``capital_paid_cum``/``total_paid_cum``: payments with ``paid_on <= cut``
      (payments before disbursement count from the first cut).
    * ``balance``: largest scheduled balance minus capital paid, floored at 0;
      0 in the finish month.
    * ``dpd``: cut minus the earliest due date among instalments not paid
      strictly before the cut, floored at 0; 0 in the finish month or when
      nothing is unpaid.  A payment made on the cut lowers the balance but the
      instalment still counts as unpaid that day.
    * ``since`` leaves out the months before its own; the totals still count everything paid earlier.
    """
    as_of_c = _date_lit(as_of)
    if since is not None:
        start = F.col("disbursed_on")
        loans = loans.withColumn("disbursed_on", F.when(start < F.lit(since), F.lit(since)).otherwise(start))
    lo = loans.select(
        "loan_id", "disbursed_on", "finished_on",
        period_of("disbursed_on").alias("_first"),
        period_of(F.least(F.coalesce("finished_on", as_of_c), as_of_c)).alias("_last"),
        period_of("finished_on").alias("_finished"))
    cur = current_ledger(ledger, loans).select(
        "loan_id", "due_on", "paid_on", "scheduled_balance", "capital_paid", "total_paid")
    ev = cur.join(lo.select("loan_id", "_first", "_last"), "loan_id")

    # Payments: bucket = month of payment, clamped to the first cut.
    pay_period = F.greatest(period_of("paid_on"), F.col("_first"))
    # Unpaid instalments: counted at every cut on or before the payment date,
    # so bucket = latest such cut (the last cut when never paid).
    due_period = F.when(F.col("paid_on").isNull(), F.col("_last")).otherwise(
        F.least(latest_cut_on_or_before("paid_on"), F.col("_last")))
    nodate = F.lit(None).cast("date")
    nomoney = F.lit(None).cast(MONEY)

    def event(cond, period, cap, tot, due, sb):
        return F.when(cond, F.struct(period.alias("period"), cap.alias("cap"), tot.alias("tot"),
                                     due.alias("due"), sb.alias("sb")))
    # One pass over the ledger: each row yields up to three month events
    # (payment, unpaid-instalment bucket, scheduled balance), so the ledger
    # is read and shuffled once.
    events = ev.select("loan_id", F.explode(F.array(
        event(F.col("paid_on").isNotNull() & (pay_period <= F.col("_last")), pay_period,
              zero_if_null("capital_paid"), zero_if_null("total_paid"), nodate, nomoney),
        event(due_period >= F.col("_first"), due_period, nomoney, nomoney, F.col("due_on"), nomoney),
        event(F.lit(True), F.col("_first"), nomoney, nomoney, nodate, F.col("scheduled_balance")),
    )).alias("e")).where(F.col("e").isNotNull()).select("loan_id", "e.*")
    # Still partitioned by loan after the newest-load window: this
    # aggregation needs no shuffle.
    monthly = events.groupBy("loan_id", "period").agg(
        F.sum("cap").alias("cap"), F.sum("tot").alias("tot"), F.min("due").alias("due"),
        F.max("sb").alias("sb"))

    skel = expand_active_months(lo, "disbursed_on", "finished_on", as_of_c)
    skel_rows = skel.select("loan_id", "period", "cut", "_finished", F.lit(1).alias("_panel"))
    facts = (monthly.withColumn("cut", F.lit(None).cast("date"))
             .withColumn("_finished", F.lit(None).cast("int"))
             .withColumn("_panel", F.lit(0)))
    # One shuffle of loan-month rows by loan: the grouping below and the
    # window over the loan's months both reuse it.
    both = skel_rows.unionByName(facts, allowMissingColumns=True).repartition("loan_id")
    g = both.groupBy("loan_id", "period").agg(
        F.max("_panel").alias("_panel"), F.max("cut").alias("cut"),
        F.max("_finished").alias("_finished"),
        F.sum("cap").alias("cap"), F.sum("tot").alias("tot"),
        F.min("due").alias("due"), F.max("sb").alias("sb"))
    g = g.where(F.col("_panel") == 1)

    w = Window.partitionBy("loan_id").orderBy("period")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = w.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = Window.partitionBy("loan_id")
    p = g.select(
        "loan_id", "period", "cut", "_finished",
        F.coalesce(F.sum("cap").over(upto), F.lit(0)).cast(MONEY).alias("capital_paid_cum"),
        F.coalesce(F.sum("tot").over(upto), F.lit(0)).cast(MONEY).alias("total_paid_cum"),
        F.min("due").over(after).alias("_next_due"),
        F.max("sb").over(whole).alias("_max_sb"))
    in_finish = F.coalesce(F.col("period") == F.col("_finished"), F.lit(False))
    balance = F.when(in_finish | F.col("_max_sb").isNull(), F.lit(0)).otherwise(
        F.greatest(F.col("_max_sb") - F.col("capital_paid_cum"), F.lit(0)))
    dpd = F.when(in_finish | F.col("_next_due").isNull(), F.lit(0)).otherwise(
        F.greatest(F.datediff("cut", "_next_due"), F.lit(0)))
    return p.select("loan_id", "period", "cut", "capital_paid_cum", "total_paid_cum",
                    balance.cast(MONEY).alias("balance"), dpd.cast("int").alias("dpd"))


def lending_provisions(panel: DataFrame) -> DataFrame:
    """Risk class, provision rate, provision and DPD band of each loan-month."""
    cls, rate = provision_class("dpd")
    out = panel.select("*", cls.alias("risk_class"), rate.alias("provision_rate"))
    return out.select(
        "*", money(F.col("provision_rate") * F.col("balance")).alias("provision"),
        assign_band("dpd", LENDING_DPD_EDGES, range_labels(LENDING_DPD_EDGES)).alias("dpd_band"))


def sticky_write_offs(provisions: DataFrame, threshold: int = WRITE_OFF_DPD,
                      known: DataFrame | None = None) -> DataFrame:
    """Written off from the first month with DPD above ``threshold``, never
    reversed.  ``known`` lists loans that were written off before for other
    reasons, as ``loan_id`` and ``known_period``; they stay written off.  The provision becomes the full balance in that month and 0
    afterwards; later months with DPD <= 30 are cures."""
    whole = Window.partitionBy("loan_id")
    lost = F.col("dpd") > threshold
    if known is not None:
        provisions = provisions.join(known, "loan_id", "left")
        lost = lost | F.coalesce(F.col("period") >= F.col("known_period"), F.lit(False))
    wo = F.min(F.when(lost, F.col("period"))).over(whole)
    out = provisions.withColumn("write_off_period", wo).drop("known_period")
    wop = F.col("write_off_period")
    after = F.coalesce(F.col("period") > wop, F.lit(False))
    at = F.coalesce(F.col("period") == wop, F.lit(False))
    provision_after = (F.when(at, F.col("balance")).when(after, F.lit(0))
                       .otherwise(F.col("provision")).cast(MONEY))
    return out.select(
        "*",
        F.coalesce(F.col("period") >= wop, F.lit(False)).alias("written_off"),
        at.alias("write_off_month"),
        provision_after.alias("provision_after"),
        (after & (F.col("dpd") <= 30)).alias("cured"))


def write_off_recoveries(write_offs: DataFrame) -> DataFrame:
    """Recovered to date (balance at write-off minus current balance, floored
    at 0) and capital collected in each month after the write-off.

    ``write_offs`` is :func:`sticky_write_offs` output that still carries
    ``capital_paid_cum``.
    """
    whole = Window.partitionBy("loan_id")
    prev = Window.partitionBy("loan_id").orderBy("period")
    w = write_offs.select(
        "*",
        F.max(F.when(F.col("write_off_month"), F.col("balance"))).over(whole)
         .alias("balance_at_write_off"),
        F.lag("capital_paid_cum").over(prev).alias("_prev_cum"))
    w = w.where("written_off")
    monthly = F.when(F.col("write_off_month"), F.lit(0)).otherwise(
        F.col("capital_paid_cum") - F.coalesce(F.col("_prev_cum"), F.lit(0)))
    return w.select(
        "loan_id", "period", F.col("balance_at_write_off").cast(MONEY).alias("balance_at_write_off"),
        F.greatest(F.col("balance_at_write_off") - F.col("balance"), F.lit(0)).cast(MONEY)
         .alias("recovered_to_date"),
        monthly.cast(MONEY).alias("monthly_recovery"))


def known_write_offs(loans: DataFrame, watch_lists: DataFrame, history: DataFrame | None, period: int) -> DataFrame:
    """Loans listed as written off up to ``period``, or written off in an earlier month of ``history``, with the
    first such month as ``known_period``."""
    listed = (watch_lists.where((norm_text("list_type") == "write_off") & (F.col("period") <= period))
              .groupBy("contract_id").agg(F.min("period").alias("known_period"))
              .join(loans.select("loan_id", "contract_id"), "contract_id").select("loan_id", "known_period"))
    if history is not None:
        frozen = history.where((F.col("period") < period) & F.col("write_off_period").isNotNull())
        listed = listed.unionByName(frozen.select("loan_id", F.col("write_off_period").alias("known_period")))
    return listed.groupBy("loan_id").agg(F.min("known_period").alias("known_period"))


def closing_panel(loans: DataFrame, ledger: DataFrame, watch_lists: DataFrame, history: DataFrame | None,
                  cut: dt.date) -> DataFrame:
    """Panel rows that the close of the month ending on ``cut`` needs.

    The first close takes every month from the ledger.  Later ones take only their own from it; the earlier
    months come from ``history``, as published, and only those of written-off loans matter to the new one."""
    if history is None:
        return lending_panel(loans, ledger, cut)
    month = lending_panel(loans, ledger, cut, since=cut.replace(day=1))
    period = cut.year * 100 + cut.month
    lost = known_write_offs(loans, watch_lists, history, period).select("loan_id")
    earlier = history.where(F.col("period") < period).join(lost, "loan_id", "left_semi")
    return month.unionByName(earlier.select(month.columns))


def month_close(loans: DataFrame, fx_daily: DataFrame, watch_lists: DataFrame, panel: DataFrame,
                history: DataFrame | None, period: int) -> DataFrame:
    """Panel rows of a monthly close: provisions, write-offs and recoveries with PEN amounts and
    the loan's vintage (contract cohort, disbursement month and months since).

    A loan listed as written off, or written off in an earlier month of ``history``, is so
    from that month even when today's ledger no longer shows it late.
    """
    known = known_write_offs(loans, watch_lists, history, period)
    lost = sticky_write_offs(lending_provisions(panel), known=known)
    recovered = write_off_recoveries(lost)
    started = F.col("disbursed_on")
    loan = cohort_of(loans).select("loan_id", "contract_id", "currency", "loan_type", "cohort", "disbursed_on",
                                   period_of(started).alias("vintage"))
    rows = lost.join(recovered, ["loan_id", "period"], "left").join(loan, "loan_id")
    rows = rows.withColumn("months_on_book", F.months_between(F.trunc("cut", "MM"), F.trunc(started, "MM")).cast("int"))
    return convert_currency(rows, ["balance", "provision_after", "recovered_to_date", "monthly_recovery"],
                            "currency", "period", monthly_rates(fx_daily))


def cohort_of(loans: DataFrame) -> DataFrame:
    """Loan to contract cohort; extensions form their own cohort."""
    cohort = F.when(F.col("is_extension"), F.concat(F.col("contract_id"), F.lit("-E"))).otherwise(
        F.col("contract_id"))
    return loans.select("*", cohort.alias("cohort"))


def contract_vintages(loans: DataFrame, panel: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Cohort per contract extended to every month-end up to ``as_of``, with
    the balance and PAR30 of one unfinished loan (the lowest loan id with a
    positive balance that month)."""
    lc = cohort_of(loans)
    attrs = lc.groupBy("cohort").agg(
        F.min("disbursed_on").alias("first_disbursed_on"),
        F.max("principal").alias("amount"),
        F.max_by("currency", F.struct(F.col("disbursed_on"), -F.col("loan_id"))).alias("currency"))
    months = expand_active_months(attrs, "first_disbursed_on", None, _date_lit(as_of))
    live = (panel.where(F.col("balance") > 0)
            .join(lc.select("loan_id", "cohort"), "loan_id")
            .groupBy("cohort", "period")
            .agg(F.min("loan_id").alias("loan_id"),
                 F.min_by(F.struct("balance", "dpd"), "loan_id").alias("_pick")))
    j = months.join(live, ["cohort", "period"], "left")
    bal = F.coalesce(F.col("_pick.balance"), F.lit(0)).cast(MONEY)
    par30 = F.when(F.col("_pick.dpd") > 30, F.col("_pick.balance")).otherwise(F.lit(0)).cast(MONEY)
    return j.select("cohort", "period", "first_disbursed_on", "amount", "currency", "loan_id",
                    bal.alias("balance"), par30.alias("par30"))


def cumulative_default(loans: DataFrame, panel: DataFrame, period: int = 202512) -> DataFrame:
    """Per disbursement month: balance more than 30 days late at ``period``
    over the amount originated."""
    lc = loans.select("loan_id", "principal", period_of("disbursed_on").alias("cohort"))
    orig = lc.groupBy("cohort").agg(F.sum("principal").cast(MONEY).alias("originated"))
    late = (panel.where((F.col("period") == period) & (F.col("dpd") > 30))
            .join(lc.select("loan_id", "cohort"), "loan_id")
            .groupBy("cohort").agg(F.sum("balance").alias("_par30")))
    j = orig.where(F.col("cohort") <= period).join(late, "cohort", "left")
    par30 = F.coalesce("_par30", F.lit(0)).cast(MONEY)
    return j.select("cohort", "originated", par30.alias("par30"),
                    F.try_divide(par30.cast("double"), F.col("originated").cast("double")).alias("ratio"))


def vintage_matrix(loans: DataFrame, panel: DataFrame) -> DataFrame:
    """Cohort by month of PAR30, PAR60 and PAR90 balance beside the amount
    originated by the cohort."""
    lc = loans.select("loan_id", "principal", period_of("disbursed_on").alias("cohort"))
    orig = lc.groupBy("cohort").agg(F.sum("principal").cast(MONEY).alias("originated"))
    par = lambda n: F.sum(F.when(F.col("dpd") > n, F.col("balance")).otherwise(0)).cast(MONEY)
    m = (panel.join(lc.select("loan_id", "cohort"), "loan_id")
         .groupBy("cohort", "period")
         .agg(par(30).alias("par30"), par(60).alias("par60"), par(90).alias("par90")))
    return m.join(orig, "cohort").select("cohort", "period", "originated", "par30", "par60", "par90")


def portfolio_evolution(provisions: DataFrame) -> DataFrame:
    """Open loans by month: balance, PAR30/60/90, their ratios, provisions."""
    open_ = provisions.where(F.col("balance") > 0)
    par = lambda n: F.sum(F.when(F.col("dpd") > n, F.col("balance")).otherwise(0)).cast(MONEY)
    g = open_.groupBy("period").agg(
        F.count("*").alias("loans"), F.sum("balance").cast(MONEY).alias("balance"),
        par(30).alias("par30"), par(60).alias("par60"), par(90).alias("par90"),
        F.sum("provision").cast(MONEY).alias("provision"))
    ratio = lambda c: F.try_divide(F.col(c).cast("double"), F.col("balance").cast("double"))
    return g.select("period", "loans", "balance", "par30", "par60", "par90",
                    ratio("par30").alias("ratio30"), ratio("par60").alias("ratio60"),
                    ratio("par90").alias("ratio90"), "provision")


def delinquency_summary(panel: DataFrame) -> DataFrame:
    """By month: total and late balance, five DPD bands and the share over
    120 days."""
    def band(lo, hi=None):
        cond = F.col("dpd") >= lo if hi is None else F.col("dpd").between(lo, hi)
        return F.sum(F.when(cond, F.col("balance")).otherwise(0)).cast(MONEY)
    g = panel.groupBy("period").agg(
        F.sum("balance").cast(MONEY).alias("total"),
        F.sum(F.when(F.col("dpd") > 0, F.col("balance")).otherwise(0)).cast(MONEY).alias("late"),
        band(1, 30).alias("b1_30"), band(31, 60).alias("b31_60"), band(61, 90).alias("b61_90"),
        band(91, 120).alias("b91_120"), band(121).alias("b120_plus"))
    share = F.when(F.col("total") != 0, F.col("b120_plus").cast("double") / F.col("total").cast("double"))
    return g.select("*", share.alias("share_over_120"))


def roll_rates(panel: DataFrame, last_period: int, edges=TAPE_DPD_EDGES) -> DataFrame:
    """Migration of open loans between DPD bands from one month to the next, with the share of
    the starting band's balance that moved; ``paid`` when nothing is owed in the next month.
    Moves into months up to ``last_period`` count."""
    band = F.when(F.col("balance") > 0, assign_band("dpd", edges, range_labels(edges)))
    months = Window.partitionBy("loan_id").orderBy("period")
    p = panel.select("loan_id", "period", "balance", band.alias("from_band"))
    p = p.select("*", F.coalesce(F.lead("from_band").over(months), F.lit("paid")).alias("to_band"))
    moved = (p.where(F.col("from_band").isNotNull() & (F.col("period") < last_period))
             .groupBy(add_periods("period", 1).alias("period"), "from_band", "to_band")
             .agg(F.count("*").alias("loans"), F.sum("balance").cast(MONEY).alias("balance")))
    total = F.sum("balance").over(Window.partitionBy("period", "from_band"))
    return moved.select("*", F.try_divide(F.col("balance").cast("double"), total.cast("double")).alias("share"))


def lending_dpd_buckets(panel: DataFrame, edges=TAPE_DPD_EDGES) -> DataFrame:
    """Monthly open balance by DPD band, with loan counts and shares."""
    labels = range_labels(edges)
    g = (panel.where(F.col("balance") > 0)
         .groupBy("period", assign_band("dpd", edges, labels).alias("band"))
         .agg(F.count("*").alias("loans"), F.sum("balance").cast(MONEY).alias("balance")))
    total = F.sum("balance").over(Window.partitionBy("period"))
    return g.select("period", "band", "loans", "balance",
                    F.try_divide(F.col("balance").cast("double"), total.cast("double")).alias("share"))
