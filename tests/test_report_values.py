"""Hand-computed values of reports, on operations, deals and lists made up for the tests."""

import base64
import datetime as dt
from decimal import Decimal as M

import pytest

from creditflow.plans import commercial, factoring, factoring_panel, loan_tape, reports
from creditflow.sources.tables import read_table
from creditflow.sources.workbooks import bank_ledger_lines
from tests.test_sources_streaming import _xlsx

D, T = dt.date, dt.datetime


@pytest.fixture(scope="module")
def made(spark, root):
    """Rows of an input table from dictionaries; all other columns are null."""
    def rows(table, *given):
        schema = read_table(spark, root, table).schema
        return spark.createDataFrame([[g.get(c) for c in schema.names] for g in given], schema)
    return rows


@pytest.fixture(scope="module")
def requests(made):
    return made("requests", dict(
        request_id=1, code="OP1", status="disbursed", product="factoring", company_tax_id="20100000001", company_name="Seller",
        third_party_tax_id="20100000002", third_party_name="Debtor", currency="USD", financing=M(1000), financing_cost=M("33.30"),
        interest_rate=0.02, investor_rate=0.015, commission=M(118), disbursed_at=T(2025, 1, 10, 15), due_date=D(2025, 3, 11)))


@pytest.fixture(scope="module")
def deals(made):
    crm = dict(deal_name="A deal with a name", stage="Closed", pipeline="factoring", product="factoring", debtor_tax_id="20100000003",
               debtor_name="CRM debtor", seller_tax_id="20100000004", seller_name="CRM seller", currency="PEN", financed=M(600), rate_text="1,50%",
               disbursed_on=D(2025, 1, 15), due_date=D(2025, 2, 20), commission=M(0), operation_type=" Advance ", invoice_list="F2,F1", repurchased=False)
    return made("deals", dict(crm, deal_id=1, auction_code=" CRM1 "), dict(crm, deal_id=2, auction_code="CRM1", financed=M(999)),
                dict(crm, deal_id=3, auction_code="OP2", disbursed_on=D(2024, 1, 15)))


@pytest.fixture(scope="module")
def fx(made):
    return made("fx_daily", dict(day=D(2025, 1, 30), rate=M(4)), dict(day=D(2025, 1, 31), rate=M(0)))


def test_profitability(requests, deals, fx):
    got = {r.code: r for r in reports.operation_profitability(requests, deals, fx).collect()}
    op = got["OP1"]
    assert (op.projected_interest, op.result, op.profit, op.projected_interest_pen) == (M("40.40"), M("158.40"), M("138.40"), M("161.60"))
    assert op.all_in_rate == pytest.approx(1.118**0.5 - 1 + 0.02)
    assert (got["CRM1"].financed, got["CRM1"].days, got["CRM1"].projected_interest) == (600, 36, M("10.82"))
    totals = {r.period: r for r in reports.profitability_totals(reports.operation_profitability(requests, deals, fx)).collect()}
    assert (totals[202501].operations, totals[202501].financed_pen) == (2, 4600)


def test_financing_cost(requests, deals):
    got = {r.code: tuple(r)[1:] for r in factoring.financing_cost_invoices(requests, deals).collect()}
    assert got["OP1"] == ("platform", D(2025, 1, 10), "USD", M("33.30"), 0.02, 0.015, None)
    assert got["CRM1"] == ("crm", D(2025, 1, 15), "PEN", M("9.00"), 0.015, None, None)


def test_tax_report(requests, deals):
    got = {r.code: r for r in factoring.tax_disbursement_report(requests, deals, 2025).collect()}
    assert got.keys() == {"OP1", "CRM1"}
    assert (got["OP1"].debtor_name, got["OP1"].seller_name, got["OP1"].operation_type, got["OP1"].commission_net) == ("Debtor", "Seller", "regular", 100)
    assert (got["CRM1"].debtor_name, got["CRM1"].operation_type, got["CRM1"].channel_order, got["CRM1"].financed) == ("CRM debtor", "advance", 1, 600)
    assert [x.strip() for x in got["CRM1"].invoices.split(",")] == ["F1", "F2"]


def test_repurchases(made, fx):
    bought = dict(deal_id=1, auction_code="R1", pipeline="compra_interna", stage="closed", currency="PEN", financed=M(500), invoice_net=M(600),
                  purchased_on=D(2025, 1, 20), disbursed_on=D(2024, 12, 1), due_date=D(2025, 2, 10), closed_at=T(2025, 3, 6, 3), rate_text="2%", invoice_count=1)
    panel = factoring_panel.repurchase_panel(made("deals", bought, dict(bought, deal_id=2, pipeline="factoring", auction_code="X")), made("watch_lists"), fx)
    got = [(r.period, r.balance, r.capital_paid, r.guarantee_paid, r.term_days, r.disbursed_count) for r in panel.orderBy("period").collect()]
    assert got == [(202501, 500, 0, 0, 0, 0), (202502, 500, 0, 0, 0, 0), (202503, 0, 500, 100, 0, 0)]


def test_concentration(spark):
    panel = spark.createDataFrame([(202501, p, b, b) for p, b in (("A", 60), ("A", 10), ("B", 20), ("C", 10), ("D", 0))],
                                  "period int, debtor_tax_id string, balance int, balance_pen int")
    row = reports.concentration(panel).first()
    assert (row.parties, row.total, row.top1, row.top5, row.share_top1) == (3, 100, 70, 100, 0.7)


def test_targets_are_typed(made):
    line = dict(cut_text="31/1/2024", executive=" ana ", national_id="12345678.0", profit_text="S/ 120,000.00", financed_text="", all_in_rate_text="1.85%",
                new_sellers_text="3", seller_stock_text="x")
    rows = commercial.load_targets(made("targets", dict(line, target_id=1), dict(line, target_id=2, national_id="nan"), dict(line, target_id=3, cut_text="")),
                                   T(2024, 2, 1)).collect()
    assert [(r.target_id, r.cut, r.period, r.executive, r.national_id, r.profit, r.financed, r.new_sellers, r.seller_stock) for r in rows] == [
        (1, D(2024, 1, 31), 202401, "ANA", "12345678", 120000, None, 3, None)]
    assert float(rows[0].all_in_rate) == pytest.approx(0.0185)


def test_recoveries(made):
    loan = dict(contract_id="C", disbursed_on=D(2025, 1, 1))
    loans = made("loans", dict(loan, loan_id=1, principal=M(100)), dict(loan, loan_id=2, principal=M(300), disbursed_on=D(2025, 2, 1)),
                 dict(loan, loan_id=3, principal=M(100), disbursed_on=D(2025, 2, 1)))
    found = loans.sparkSession.createDataFrame([("C", "collection", M(80)), ("C", "legal", M(50))], "contract_id string, source string, amount decimal(18,2)")
    got = {(r.loan_id, r.source): r.allocated for r in loan_tape.allocate_recoveries(loans, found).collect()}
    assert got == {(2, "collection"): 60, (3, "collection"): 20, (1, "legal"): 10, (2, "legal"): 30, (3, "legal"): 10}
    award = dict(loan_id=1, assigned_condition="Cancelado con Arbitraje ", total_paid=M(10001))
    ledger = made("ledger", award, award, dict(award, total_paid=M(10000)), dict(award, loan_id=2, assigned_condition="normal"))
    assert [(r.loan_id, r.source, r.allocated) for r in loan_tape.arbitration_recoveries(ledger, loans).collect()] == [(1, "arbitration", 20002)]


def test_valid_workbook(spark):
    cells = {"B5": "ACC-1", "A7": "Emisión", "B7": "SD.", "C7": "Ingreso", "D7": "Notes", "A8": "05/03/2024", "B8": "000012", "C8": "1,499.34", "D8": "x",
             "D9": "only an unnamed column", "A10": " 2024 "}
    books = spark.createDataFrame([("a.xlsx", base64.b64encode(_xlsx(cells, "BANCO SOLES")).decode()), ("b.xlsx", base64.b64encode(_xlsx(cells, "Resumen")).decode())],
                                  "file string, content string")
    lines = bank_ledger_lines(books).orderBy("issued_text").collect()
    assert [(r.file, r.sheet, r.account, r.issued_text, r.ledger_no, r.inflow, r.memo, r.error) for r in lines] == [
        ("a.xlsx", "BANCO SOLES", "ACC-1", " 2024 ", None, None, None, None), ("a.xlsx", "BANCO SOLES", "ACC-1", "05/03/2024", "000012", "1,499.34", None, None)]
    assert {r.file for r in bank_ledger_lines(books, ("Resumen",)).collect()} == {"b.xlsx"}
