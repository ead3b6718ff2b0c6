"""Hand-computed cases for boundaries and quirks, on small rows built here."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from creditflow import jobs
from creditflow.functions.finance import accrue_interest, implied_days
from creditflow.functions.parsing import parse_date_text
from creditflow.functions.text import clean_tax_id
from creditflow.operators.calendar import expand_active_months
from creditflow.operators.fx import month_end_fx
from creditflow.plans import factoring_panel as fp
from creditflow.plans import lending, ledger as led, reports
from creditflow.sources.tables import TableSource

D = dt.date
LEDGER_SCHEMA = ("loan_id bigint, instalment_no int, loaded_at timestamp, due_on date, paid_on date, "
                 "scheduled_balance decimal(18,2), capital_paid decimal(18,2), total_paid decimal(18,2), "
                 "status string")
LOANS_SCHEMA = "loan_id bigint, disbursed_on date, finished_on date, principal decimal(18,2)"
T0 = dt.datetime(2025, 9, 30, 7, 0)


def one_col(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {typ}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_expand_active_months_month_ends_and_empty_range(spark):
    df = spark.createDataFrame([(1, D(2024, 1, 15), D(2024, 3, 2)), (2, D(2024, 3, 5), D(2024, 1, 2))],
                               "id int, s date, e date")
    out = expand_active_months(df, "s", "e", D(2025, 12, 31)).orderBy("id", "period").collect()
    assert [(r.id, r.cut) for r in out] == [(1, D(2024, 1, 31)), (1, D(2024, 2, 29)), (1, D(2024, 3, 31))]


def test_month_end_fx_skips_zero_quote(spark):
    fx = spark.createDataFrame([(D(2024, 1, 30), Decimal("3.70")), (D(2024, 1, 31), Decimal("0"))],
                               "day date, rate decimal(12,6)")
    assert [(r.period, float(r.rate)) for r in month_end_fx(fx).collect()] == [(202401, 3.7)]


def _panel(spark, loans, rows, as_of=D(2024, 3, 31)):
    lo = spark.createDataFrame(loans, LOANS_SCHEMA)
    lg = spark.createDataFrame(rows, LEDGER_SCHEMA)
    return lending.lending_panel(lo, lg, as_of).orderBy("loan_id", "period")


def test_payment_on_cut_lowers_balance_but_stays_unpaid(spark):
    loans = [(1, D(2024, 1, 1), None, Decimal("200"))]
    rows = [(1, 1, T0, D(2024, 1, 10), D(2024, 1, 31), Decimal("200"), Decimal("100"), Decimal("110"), "paid"),
            (1, 2, T0, D(2024, 2, 10), None, Decimal("100"), None, None, "pending")]
    out = _panel(spark, loans, rows).collect()
    jan = out[0]
    assert jan.balance == Decimal("100.00") and jan.dpd == 21
    # February: first instalment paid before the cut; second due Feb 10, unpaid.
    assert out[1].dpd == 19 and out[1].balance == Decimal("100.00")


def test_payments_before_disbursement_count_and_duplicates_once(spark):
    loans = [(1, D(2024, 2, 1), None, Decimal("100"))]
    row = (1, 1, T0, D(2024, 3, 1), D(2024, 1, 20), Decimal("100"), Decimal("40"), Decimal("40"), "partial")
    out = _panel(spark, loans, [row, row]).collect()
    assert out[0].capital_paid_cum == Decimal("40.00") and out[0].balance == Decimal("60.00")


def test_newest_load_replaces_older_rows(spark):
    loans = [(1, D(2024, 1, 1), None, Decimal("100"))]
    later = dt.datetime(2025, 12, 31, 7, 0)
    rows = [(1, i, T0, D(2024, 1, 10), None, Decimal("100"), None, None, "pending") for i in (1, 2, 3)]
    rows += [(1, i, later, D(2024, 1, 10), D(2024, 1, 10), Decimal("100"), Decimal("50"), Decimal("50"), "paid")
             for i in (1, 2)]
    up = led.tape_upsert(spark.createDataFrame(rows, LEDGER_SCHEMA))
    assert sorted((r.instalment_no, r.loaded_at) for r in up.collect()) == [(1, later), (2, later)]
    assert led.tape_upsert(up).count() == 2


def test_provision_grid_edges(spark):
    dpds = [8, 9, 30, 31, 60, 61, 120, 121]
    panel = spark.createDataFrame([(i, 202401, d, Decimal("100")) for i, d in enumerate(dpds)],
                                  "loan_id bigint, period int, dpd int, balance decimal(18,2)")
    out = lending.lending_provisions(panel).orderBy("loan_id").collect()
    assert [float(r.provision_rate) for r in out] == [0.01, 0.05, 0.05, 0.25, 0.25, 0.60, 0.60, 1.00]


def test_write_off_is_sticky_and_recoveries_follow(spark):
    panel = spark.createDataFrame(
        [(1, 202401, 151, Decimal("1500"), Decimal("0")), (1, 202402, 40, Decimal("1000"), Decimal("500"))],
        "loan_id bigint, period int, dpd int, balance decimal(18,2), capital_paid_cum decimal(18,2)")
    wo = lending.sticky_write_offs(lending.lending_provisions(panel))
    rows = wo.orderBy("period").collect()
    assert [r.written_off for r in rows] == [True, True]
    assert [r.provision_after for r in rows] == [Decimal("1500.00"), Decimal("0.00")]
    rec = lending.write_off_recoveries(wo).orderBy("period").collect()
    assert [r.recovered_to_date for r in rec] == [Decimal("0.00"), Decimal("500.00")]
    assert [r.monthly_recovery for r in rec] == [Decimal("0.00"), Decimal("500.00")]


def test_par_thresholds(spark):
    p = spark.createDataFrame([(30, Decimal("10"), Decimal("10"))],
                              "dpd int, balance decimal(18,2), balance_pen decimal(18,2)")
    r = fp.par_columns(p).collect()[0]
    assert (r.par1, r.par15, r.par30) == (Decimal("10.00"), Decimal("10.00"), Decimal("0.00"))


def test_unified_panel_drops_offline_duplicates_only(spark):
    cols = ["code", "channel", "period", "disbursed_on", "debtor_tax_id", "seller_tax_id",
            "disbursement_period", "disbursed_count"]
    def one(ch):
        return spark.createDataFrame([("OP1", ch, 202401, D(2024, 1, 5), "A", "B", 202401, 1)],
                                     "code string, channel string, period int, disbursed_on date, "
                                     "debtor_tax_id string, seller_tax_id string, disbursement_period int, "
                                     "disbursed_count int").select(*cols)
    u = fp.unified_panel(one("online"), one("offline"), one("repurchase"))
    assert sorted(r.channel for r in u.collect()) == ["online", "repurchase"]
    assert sum(r.new_debtors for r in u.collect()) == 1


def test_offline_operations_found_elsewhere_are_dropped_before_their_months(spark, root):
    t = TableSource(spark, root)
    deals = t.deals.withColumn("auction_code", F.concat(F.lit(" "), "auction_code"))
    panel = fp.offline_panel(deals, t.watch_lists, t.fx_daily).select("code", "period", "balance")
    given = panel.select("code").distinct().orderBy("code").limit(5).union(spark.createDataFrame([(None,)], "code string"))
    codes = {r.code for r in given.collect()}
    left = fp.offline_panel(deals, t.watch_lists, t.fx_daily, elsewhere=given).select(panel.columns)
    assert len(codes) == 6 and sorted(left.collect()) == sorted(r for r in panel.collect() if r.code not in codes)


def test_portfolio_at_risk_neither_shuffles_nor_sorts_operation_months(spark, root):
    plan = jobs.par_columns(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "Scan parquet" in plan and "Exchange" not in plan and "Sort" not in plan


def test_parse_dates(spark):
    got = one_col(spark, ["5/3/2024", "20240305", "31/02/2024", "2024-03-05 10:11:12", "", None],
                  parse_date_text)
    assert got == [D(2024, 3, 5), D(2024, 3, 5), None, D(2024, 3, 5), None, None]


def test_clean_tax_ids(spark):
    got = one_col(spark, [" 20100000047 ", "20100000044.0", "20100000287.com", "2.0100e+10",
                          "None", "nan", "", "00123"], clean_tax_id)
    assert got == ["20100000047", "20100000044", "20100000287", "20100000000", None, None, None, "00123"]


def test_interest_and_implied_days(spark):
    df = spark.createDataFrame([(Decimal("1000"), 0.02, 45, Decimal("40.40"))],
                               "p decimal(18,2), r double, d int, i decimal(18,2)")
    r = df.select(accrue_interest("p", "r", "d").alias("a"),
                  accrue_interest("p", "r", "d", whole_months=True).alias("w"),
                  implied_days("p", "i", "r").alias("n")).collect()[0]
    assert (r.a, r.w, r.n) == (Decimal("30.15"), Decimal("20.00"), 60)


def test_final_instalment_gap_tolerance(spark):
    n = spark.createDataFrame(
        [(1, 1, Decimal("100"), Decimal("150"), Decimal("120")),
         (2, 1, Decimal("100"), Decimal("151"), Decimal("120"))],
        "loan_id bigint, instalment_no int, principal decimal(18,2), balance decimal(18,2), "
        "instalment decimal(18,2)")
    out = led.fix_final_instalment(n).orderBy("loan_id").collect()
    assert [r.fixed for r in out] == [False, True]
    assert out[1].principal_fixed == Decimal("151.00") and out[1].instalment_fixed == Decimal("171.00")


def test_monthly_stock_closing_in_next_month(spark):
    req = spark.createDataFrame(
        [(1, "OP1", "finished", "factoring", "A", "B", dt.datetime(2024, 1, 10, 15), Decimal("100"), None)],
        "request_id bigint, code string, status string, product string, company_tax_id string, "
        "third_party_tax_id string, disbursed_at timestamp, financing_total decimal(18,2), "
        "financing decimal(18,2)")
    hdr = spark.createDataFrame([(10, 1, "finished")], "header_id bigint, request_id bigint, status string")
    pay = spark.createDataFrame([(100, 10, dt.datetime(2024, 2, 10, 15))],
                                "payment_id bigint, header_id bigint, paid_at timestamp")
    out = reports.monthly_stock(req, hdr, pay, D(2024, 1, 1), D(2024, 3, 31)).orderBy("period").collect()
    assert [(r.period, r.operations) for r in out] == [(202401, 1), (202402, 0), (202403, 0)]
