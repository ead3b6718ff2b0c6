"""Status of every factoring operation by month, and the reports that follow from it.

Platform operations follow their payments; CRM-only operations and repurchases
follow the closing date of their deal.  Each operation generates its own months,
and payments are summed per operation and month before they meet them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditflow.functions.common import MONEY, norm_text
from creditflow.functions.dates import local_date, period_of
from creditflow.operators.calendar import _date_lit, expand_active_months
from creditflow.operators.running import months_with_totals, running_steps
from creditflow.plans import factoring_panel
from creditflow.plans.factoring import (crm_only_deals, decompose_payments, financed_amount, live_requests,
                                        parents_of_live, with_disbursement_date)


def platform_months(requests: DataFrame, deals: DataFrame, headers: DataFrame, payments: DataFrame,
                    watch_lists: DataFrame, as_of) -> DataFrame:
    """Platform operations by month from disbursement to ``as_of``, with capital paid to date.

    Only payments on or after disbursement count.  When one of them belongs to a finished
    header, the operation ends, closed, in the month of its last payment.
    """
    live = live_requests(requests).join(parents_of_live(requests), "code", "left_anti")
    ops = with_disbursement_date(live, requests, deals).where(F.col("disbursed_on").isNotNull()).select(
        "code", "currency", "executive", "due_date", "disbursed_on", financed_amount().alias("financed"))
    header = headers.select("header_id", "code", (norm_text("status") == "finished").alias("_finished"))
    paid = (decompose_payments(payments).select("header_id", "paid_on", "capital").join(header, "header_id")
            .join(ops.select("code", "disbursed_on"), "code").where(F.col("paid_on") >= F.col("disbursed_on"))
            .select("code", period_of("paid_on").alias("period"), F.col("capital").alias("capital_paid"), "paid_on", "_finished"))
    ops = ops.join(running_steps(paid, ["code"], sums=["capital_paid"], maxima=["paid_on", "_finished"]), "code", "left")
    ops = ops.withColumn("_closed_on", F.when(F.col("_finished"), F.col("paid_on")))
    ops = factoring_panel.with_listed_periods(ops.withColumn("_closed_period", period_of("_closed_on")), watch_lists)
    months = months_with_totals(ops, "disbursed_on", "_closed_on", _date_lit(as_of), sums=["capital_paid"])
    return factoring_panel.operation_status(months).select(
        "code", "period", "cut", "status", "currency", "executive", "due_date",
        "financed", F.col("capital_paid").cast(MONEY).alias("capital_paid"))


def _deal_months(deals: DataFrame, start: str, channel: str, as_of) -> DataFrame:
    """Months of each code's deal with the smallest id, from ``start`` to its closing month."""
    first = deals.groupBy("code").agg(
        F.min_by(F.struct(F.col(start).alias("start"), local_date("closed_at").alias("end")), "deal_id").alias("d"))
    months = expand_active_months(first.select("code", "d.*"), "start", "end", _date_lit(as_of))
    closed = F.coalesce(F.col("period") == period_of("end"), F.lit(False))
    return months.select("code", F.lit(channel).alias("channel"), "period",
                         F.when(closed, "closed").otherwise("open").alias("status"))


def operation_status(requests: DataFrame, deals: DataFrame, headers: DataFrame, payments: DataFrame,
                     watch_lists: DataFrame, as_of) -> DataFrame:
    """Status of each operation-month: closed, written off, forgiven or open.

    An operation that the lender bought back is a repurchase, not an offline one; it may also
    be online.
    """
    online = platform_months(requests, deals, headers, payments, watch_lists, as_of).select(
        "code", F.lit("online").alias("channel"), "period", "status")
    bought = deals.withColumn("code", F.trim("auction_code")).where(
        F.col("code").isNotNull() & F.col("purchased_on").isNotNull()
        & ((F.col("pipeline") == "compra_interna") | F.col("repurchased")))
    offline = _deal_months(crm_only_deals(requests, deals), "disbursed_on", "offline", as_of).join(
        bought.select("code").distinct(), "code", "left_anti")
    return online.unionByName(offline).unionByName(_deal_months(bought, "purchased_on", "repurchase", as_of))


def audit_panel(status: DataFrame, register: DataFrame, as_of) -> DataFrame:
    """Codes of the panel (without repurchases) against the disbursement register: where each
    was found, in which month, and whether the months agree."""
    panel = (status.where(F.col("channel").isin("online", "offline"))
             .groupBy("code").agg(F.min("period").alias("panel_period")))
    listed = register.where(F.col("disbursed_on") <= _date_lit(as_of)).select(
        "code", period_of("disbursed_on").alias("register_period"), "financed_pen")
    found = (F.when(F.col("register_period").isNull(), "panel").when(F.col("panel_period").isNull(), "register")
             .otherwise("both"))
    return panel.join(listed, "code", "full").select(
        "code", found.alias("found_in"), "panel_period", "register_period",
        F.coalesce(F.col("panel_period") == F.col("register_period"), F.lit(False)).alias("same_month"),
        "financed_pen")


def arrears_recovery(months: DataFrame) -> DataFrame:
    """Late capital of each platform operation at the start and end of a month, and what was
    recovered in between.  ``months`` is the result of :func:`platform_months`."""
    late = F.coalesce((F.col("status") != "closed") & (F.col("due_date") < F.col("cut")), F.lit(False))
    owed = F.greatest(F.col("financed") - F.col("capital_paid"), F.lit(0))
    m = months.withColumn("_late", late).withColumn(
        "closing_late", F.when(F.col("_late"), owed).otherwise(0).cast(MONEY))
    before = Window.partitionBy("code").orderBy("period")
    m = m.select("*", F.lag("closing_late", 1, 0).over(before).cast(MONEY).alias("opening_late"),
                 (F.col("capital_paid") - F.lag("capital_paid", 1, 0).over(before)).alias("_paid"))
    executive = F.trim("executive")
    return m.where((F.col("opening_late") > 0) | (F.col("closing_late") > 0)).select(
        "period", "code", F.when(executive != "", executive).alias("executive"), "currency", "opening_late",
        F.when(F.col("opening_late") > 0, F.col("_paid")).otherwise(0).cast(MONEY).alias("recovered"),
        "closing_late", F.when(F.col("_late"), F.datediff("cut", "due_date")).otherwise(0).alias("dpd"))
