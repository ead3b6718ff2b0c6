"""Hand-computed cases of exchange rates, funding defaults, debtor positions and investor fees."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from creditflow import jobs
from creditflow.operators.fx import monthly_rates, with_monthly_rate
from creditflow.plans.factoring_tape import investor_fees
from creditflow.plans.funding import funding_attribution
from creditflow.plans.reports import debtor_position
from creditflow.sources.tables import read_table

D = dt.date


def test_last_rate_holds_for_every_later_month(spark):
    fx = spark.createDataFrame([(D(2020, 1, 31), Decimal("3.5")), (D(2020, 3, 2), Decimal("3.7"))],
                               "day date, rate decimal(12,6)")
    months = spark.createDataFrame([(201912,), (202001,), (202002,), (202003,), (203503,), (None,)], "period int")
    got = {r.period: r.rate for r in with_monthly_rate(months, "period", monthly_rates(fx)).collect()}
    assert {k: v and float(v) for k, v in got.items()} == {
        201912: None, 202001: 3.5, 202002: 3.5, 202003: 3.7, 203503: 3.7, None: None}


def test_platform_operations_are_not_offline(spark, root):
    platform = read_table(spark, root, "requests").select("code")
    assert jobs.offline_factoring_panel(spark, root).join(platform, "code").count() == 0


def test_online_operations_without_bids_fall_to_the_crowd(spark):
    panel = spark.createDataFrame([("A", "online", 10.0), ("B", "offline", 10.0)], "code string, channel string, balance double")
    mix = spark.createDataFrame([], "code string, crowd double, fund double, own double, total double")
    deals = spark.createDataFrame([], "auction_code string, funding_source string, deal_id long")
    got = {r.code: (r.balance_crowd, r.balance_fund) for r in funding_attribution(panel, mix, deals, ("balance",)).collect()}
    assert got == {"A": (10, 0), "B": (0, 10)}


def test_debtor_position_and_investor_fees(spark):
    requests = spark.createDataFrame(
        [(1, "A", "finished"), (2, "B", "disbursed"), (3, "C", "cancelled")], "request_id long, code string, status string"
    ).select("*", F.lit("factoring").alias("product"), F.lit("20100000001").alias("company_tax_id"),
             F.lit("20200000002").alias("third_party_tax_id"), F.lit("USD").alias("currency"), F.lit(D(2025, 12, 1)).alias("due_date"))
    headers = spark.createDataFrame([(1, "finished"), (2, " In_Progress "), (2, "in_progress"), (3, "in_progress")],
                                    "request_id long, status string")
    bids = spark.createDataFrame([(2, "won", 70), (2, "WON ", 50), (2, "lost", 9)], "request_id long, status string, amount int")
    payouts = spark.createDataFrame(
        [(2, "USD", D(2025, 2, 3), 20, 10, None), (2, "USD", None, None, 5, 2), (3, "USD", D(2025, 2, 3), 1, 1, 1)],
        "request_id long, currency string, paid_on date, capital int, success_fee int, withheld_tax int")
    deals = spark.createDataFrame([("B", D(2025, 12, 21)), ("B", D(2025, 12, 11))], "auction_code string, confirmed_due_date date")
    row, = debtor_position(requests, headers, bids, payouts, deals).collect()
    assert (row.code, row.debtor_tax_id, row.invested, row.repaid, row.balance) == ("B", "20200000002", 120, 20, 100)
    assert (row.seller_dpd, row.debtor_dpd) == (30, 10)

    fx = spark.createDataFrame([(D(2025, 1, 31), Decimal("4"))], "day date, rate decimal(12,6)")
    fee, = investor_fees(requests, payouts, fx).collect()
    assert (fee.code, fee.paid_period, fee.success_fee, fee.success_fee_pen, fee.withheld_tax_pen) == ("B", 202502, 15, 60, 8)


def test_two_folders_keep_their_own_results(spark, root, odd_root):
    first = jobs.tape_upsert(spark, root)
    rows = first.count()
    jobs.tape_upsert(spark, odd_root)
    assert first.count() == rows
