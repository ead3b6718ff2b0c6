"""Hand-computed cases of monthly closes, the factoring tape, ledger refreshes and workbooks."""

import base64
import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from creditflow import jobs
from creditflow.plans.lending import month_close
from creditflow.plans.ledger import load_changes
from creditflow.plans.loan_tape import merged_tape_loans
from creditflow.plans.operation_months import arrears_recovery
from creditflow.sources.tables import read_table
from creditflow.sources.workbooks import bank_ledger_lines

D = dt.date


def test_write_offs_of_the_history_and_the_lists_stay(spark):
    loans = spark.createDataFrame([(i, f"C{i}", "USD", "sme", False, D(2025, 1, 5)) for i in (1, 2, 3)],
                                  "loan_id long, contract_id string, currency string, loan_type string, "
                                  "is_extension boolean, disbursed_on date")
    panel = spark.createDataFrame([(i, p, D(2025, p % 100, 28), Decimal(0), Decimal(100), 0) for i in (1, 2, 3) for p in (202501, 202502)],
                                  "loan_id long, period int, cut date, capital_paid_cum decimal(18,2), "
                                  "balance decimal(18,2), dpd int")
    fx = spark.createDataFrame([(D(2025, 1, 31), Decimal(4))], "day date, rate decimal(12,6)")
    lists = spark.createDataFrame([("write_off", "C2", 202502)], "list_type string, contract_id string, period int")
    history = spark.createDataFrame([(1, 202501, 202501), (3, 202501, None)], "loan_id long, period int, write_off_period int")
    rows = month_close(loans, fx, lists, panel, history, 202502).where("period = 202502").collect()
    assert {r.loan_id: (r.written_off, r.write_off_period) for r in rows} == {1: (True, 202501), 2: (True, 202502), 3: (False, None)}
    assert {(r.balance_pen, r.vintage, r.months_on_book) for r in rows} == {(400, 202501, 1)}


def test_arrears_recovered_in_a_month(spark):
    months = spark.createDataFrame(
        [("A", 202501, D(2025, 1, 31), "open", 0), ("A", 202502, D(2025, 2, 28), "open", 30),
         ("A", 202503, D(2025, 3, 31), "closed", 100)],
        "code string, period int, cut date, status string, capital_paid int").select(
        "*", F.lit("PEN").alias("currency"), F.lit(" ").alias("executive"), F.lit(D(2025, 1, 30)).alias("due_date"),
        F.lit(100).alias("financed"))
    got = {r.period: (r.executive, r.opening_late, r.recovered, r.closing_late, r.dpd) for r in arrears_recovery(months).collect()}
    assert got == {202501: (None, 0, 0, 100, 1), 202502: (None, 100, 30, 70, 29), 202503: (None, 70, 70, 0, 0)}


def test_ledger_refresh_lists_added_removed_and_changed_instalments(spark):
    rows = [(1, 1, 1, 5, "x"), (1, 2, 1, 5, None), (1, 3, 1, 2, "x"), (1, 1, 2, 5, "x"), (1, 2, 2, 7, "y"), (1, 4, 2, None, "x"),
            (1, 1, 2, 5, "x"), (1, 9, 0, 5, "x"), (2, 1, 2, 5, "x")]
    ledger = spark.createDataFrame(rows, "loan_id long, instalment_no int, loaded_at int, capital_paid int, status string"
                                   ).withColumn("total_paid", F.col("capital_paid"))
    got = {r.instalment_no: tuple(r)[2:] for r in load_changes(ledger).collect()}
    assert got == {2: ("changed", "capital_paid,status,total_paid", 2, 2), 3: ("removed", None, -2, -2), 4: ("added", None, 0, 0)}


def test_damaged_workbooks_give_one_error_row(spark):
    # Made-up contents: neither is a workbook.
    books = spark.createDataFrame([("a.xlsx", base64.b64encode(b"PK cut off").decode()), ("b.xlsx", "?"),
                                   ("~$a.xlsx", ""), ("notes.txt", "")], "file string, content string")
    rows = bank_ledger_lines(books).collect()
    assert sorted(r.file for r in rows) == ["a.xlsx", "b.xlsx"]
    assert all(r.error and r.sheet is None for r in rows)


def test_tape_status_of_a_past_period(spark, root):
    tape = jobs.factoring_tape_loans(spark, root, 202406)
    headers = read_table(spark, root, "payment_headers").select("header_id", "code")
    later = read_table(spark, root, "payments").where("paid_at >= '2024-07-02'").join(headers, "header_id")
    assert tape.where("status = 'CLOSED'").join(later, "code", "left_semi").count() == 0
    parents = read_table(spark, root, "requests").where("status in ('disbursed', 'finished')").select(F.col("parent_code").alias("code"))
    assert tape.join(parents, "code", "left_semi").count() == 0


def test_tape_after_a_ledger_refresh(spark):
    """Loan 1 is frozen (paid in the baseline), 2 refreshed, 3 new, 4 only in the baseline."""
    early, late = dt.datetime(2025, 9, 30, 12), dt.datetime(2025, 12, 31, 12)
    def row(loan, no, due, paid, status, amount, balance, loaded):
        return (loan, no, due, paid, status, Decimal(amount), Decimal(balance), Decimal(amount) - 10, Decimal(10), loaded)
    rows = [
        row(1, 1, D(2025, 1, 31), D(2025, 2, 3), "Paid ", 110, 100, early), row(1, 1, D(2025, 1, 31), None, None, 999, 100, late),
        row(2, 1, D(2025, 1, 31), D(2025, 2, 1), "paid", 110, 300, early), row(2, 2, D(2025, 2, 28), None, None, 110, 200, early),
        row(2, 1, D(2025, 1, 31), D(2025, 2, 1), "paid", 110, 300, late), row(2, 2, D(2025, 3, 31), None, "pending", 60, 200, late),
        row(2, 2, D(2025, 3, 31), None, "pending", 60, 200, late),
        row(3, 1, D(2026, 1, 31), None, None, 110, 100, late), row(4, 1, D(2025, 1, 31), D(2026, 1, 5), "paid", 110, 100, early)]
    ledger = spark.createDataFrame(rows, "loan_id long, instalment_no int, due_on date, paid_on date, status string, instalment decimal(18,2), "
                                   "scheduled_balance decimal(18,2), principal_due decimal(18,2), interest_due decimal(18,2), loaded_at timestamp")
    for missing in ("revised_principal", "deferred_principal", "revised_interest", "deferred_interest", "revised_balance"):
        ledger = ledger.withColumn(missing, F.lit(None).cast("decimal(18,2)"))
    loans = spark.createDataFrame([(i, f"C{i}", i, "PEN", "sme", None, None, None, D(2025, 1, 1), Decimal(90), Decimal(10), 0.01) for i in range(1, 6)],
                                  "loan_id long, contract_id string, customer_id long, currency string, loan_type string, credit_situation string, "
                                  "renewed_id long, restructured_id long, disbursed_on date, received decimal(18,2), fees decimal(18,2), monthly_rate double")
    tape = {r.loan_id: (r.population, r.status, r.maturity_on, r.closed_on, r.total_amount, r.interest_outstanding, r.principal_overdue)
            for r in merged_tape_loans(loans, ledger).collect()}
    assert tape == {
        1: ("frozen", "CLOSED", D(2025, 1, 31), D(2025, 2, 3), 110, 0, 0),
        2: ("refreshed", "CURRENT", D(2025, 3, 31), None, 110 + 60 + 150, 10, 50),
        3: ("new", "CURRENT", D(2026, 1, 31), None, 110, 10, 0),
        4: ("frozen", "CURRENT", D(2025, 1, 31), None, 110, 10, 100)}
