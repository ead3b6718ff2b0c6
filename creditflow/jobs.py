"""Runnable jobs: each reads the input tables under a root folder and
returns the result of one business job as a lazy DataFrame.

Every function takes ``(spark, root)`` plus keyword parameters with the
defaults used for month-end reporting.  They wire table reads to the plan
functions in :mod:`creditflow.plans`; all the work is in the plans.
"""

from __future__ import annotations

import datetime as dt
import os
import re
import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from creditflow.plans import lending as _lending
from creditflow.plans import ledger as _ledger
from creditflow.plans import loan_tape as _tape
from creditflow.plans import cash as _cash
from creditflow.plans import commercial as _commercial
from creditflow.plans import companies as _companies
from creditflow.plans import deals as _deals
from creditflow.plans import factoring as _fac
from creditflow.plans import factoring_tape as _ftape
from creditflow.plans import funding as _funding
from creditflow.plans import operation_months as _months
from creditflow.plans import quality as _quality
from creditflow.plans import renewals as _renewals
from creditflow.plans import reports as _reports
from creditflow.operators import fx as _fx
from creditflow.operators.relational import look_up_through
from creditflow.sources import csv_exchange as _csv
from creditflow.sources import month_store as _months_store
from creditflow.sources import sinks as _sinks
from creditflow.sources import workbooks as _workbooks
from creditflow.session import cut_lineage, scratch_path, store, work_path
from creditflow.sources.tables import TableSource, define_view
from creditflow.streaming import daily_collections as _live

AS_OF = dt.date(2025, 12, 31)
PERIOD = 202512

_SQL_DIR = os.path.join(os.path.dirname(__file__), "plans", "sql")


def reference_sql(name: str) -> str | None:
    """SQL text that states the result of job ``name`` independently of the
    Spark plan (plain joins and filters), when one is kept beside the plans.

    ``@other`` inside the text stands for the SQL of job ``other``;
    ``@_part{expr}`` for a shared fragment applied to ``expr``.
    """
    path = os.path.join(_SQL_DIR, f"{name}.sql")
    if not os.path.exists(path):
        return None
    with open(path, encoding="utf-8") as fh:
        text = fh.read()
    def expand(m):
        part = reference_sql(m.group(1))
        return part.replace("$X", m.group(3)) if m.group(3) is not None else part
    return re.sub(r"@([a-z_0-9]+)(\{([^{}]*)\})?", expand, text)


def reference_sql_names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_SQL_DIR)
                  if f.endswith(".sql") and not f.startswith("_"))


# --------------------------------------------------------------- lending

def lending_panel(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    t = TableSource(spark, root)
    return _lending.lending_panel(t.loans, t.ledger, as_of)


def _panel(t: TableSource, as_of) -> DataFrame:
    return _lending.lending_panel(t.loans, t.ledger, as_of)


def lending_provisions(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    t = TableSource(spark, root)
    return _lending.lending_provisions(_panel(t, as_of)).select(
        "loan_id", "period", "dpd", "balance", "risk_class", "provision_rate", "provision",
        "dpd_band")


def _write_offs(t: TableSource, as_of) -> DataFrame:
    return _lending.sticky_write_offs(_lending.lending_provisions(_panel(t, as_of)))


def sticky_write_offs(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    t = TableSource(spark, root)
    return _write_offs(t, as_of).select(
        "loan_id", "period", "dpd", "balance", "write_off_period", "written_off",
        "write_off_month", "provision_after", "cured")


def write_off_recoveries(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    t = TableSource(spark, root)
    return _lending.write_off_recoveries(_write_offs(t, as_of))


def contract_vintages(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    t = TableSource(spark, root)
    return _lending.contract_vintages(t.loans, _panel(t, as_of), as_of)


def cumulative_default(spark: SparkSession, root: str, period: int = PERIOD,
                       as_of=AS_OF) -> DataFrame:
    t = TableSource(spark, root)
    return _lending.cumulative_default(t.loans, _panel(t, as_of), period)


def vintage_matrix(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    t = TableSource(spark, root)
    return _lending.vintage_matrix(t.loans, _panel(t, as_of))


def portfolio_evolution(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    t = TableSource(spark, root)
    return _lending.portfolio_evolution(_lending.lending_provisions(_panel(t, as_of)))


def delinquency_summary(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    t = TableSource(spark, root)
    return _lending.delinquency_summary(_panel(t, as_of))


def lending_dpd_buckets(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    t = TableSource(spark, root)
    return _lending.lending_dpd_buckets(_panel(t, as_of))


def roll_rates(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    t = TableSource(spark, root)
    return _lending.roll_rates(_panel(t, as_of), as_of.year * 100 + as_of.month)


def ledger_load_changes(spark: SparkSession, root: str) -> DataFrame:
    return _ledger.load_changes(TableSource(spark, root).ledger)


def finished_loans(spark: SparkSession, root: str) -> DataFrame:
    t = TableSource(spark, root)
    return _ledger.finished_loans(t.ledger, t.loans)


def check_finish_dates(spark: SparkSession, root: str) -> DataFrame:
    t = TableSource(spark, root)
    return _ledger.check_finish_dates(t.ledger, t.loans)


def _normalized(t: TableSource, keep_raw: bool = False) -> DataFrame:
    return _ledger.normalize_ledger(t.ledger, t.loans, t.fx_daily, keep_raw=keep_raw)


def normalize_ledger(spark: SparkSession, root: str) -> DataFrame:
    return _normalized(TableSource(spark, root))


def fix_final_instalment(spark: SparkSession, root: str) -> DataFrame:
    t = TableSource(spark, root)
    return _ledger.fix_final_instalment(_normalized(t, True)).select(
        "loan_id", "instalment_no", "principal_fixed", "instalment_fixed", "fixed")


def mortgage_tape_schedule(spark: SparkSession, root: str) -> DataFrame:
    t = TableSource(spark, root)
    return _tape.tape_schedule(_ledger.fix_final_instalment(_normalized(t, True)))


def mortgage_tape_payments(spark: SparkSession, root: str, period: int = PERIOD) -> DataFrame:
    t = TableSource(spark, root)
    return _tape.tape_payments(_normalized(t, True), period)


def check_schedules(spark: SparkSession, root: str) -> DataFrame:
    t = TableSource(spark, root)
    fixed = _ledger.fix_final_instalment(_normalized(t, True))
    return _tape.check_schedules(fixed, t.loans, t.ledger)


def split_tape_population(spark: SparkSession, root: str) -> DataFrame:
    return _ledger.split_tape_population(TableSource(spark, root).ledger)


def tape_individual_checks(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    t = TableSource(spark, root)
    return _tape.individual_checks(_normalized(t, True), t.loans, as_of).drop("_interest_open")


def tape_aggregate_checks(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    t = TableSource(spark, root)
    checks = _tape.individual_checks(_normalized(t, True), t.loans, as_of)
    return _tape.aggregate_checks(checks, t.loans)


def tape_write_offs(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    t = TableSource(spark, root)
    return _tape.tape_write_offs(t.watch_lists, t.loans, t.ledger, _panel(t, as_of))


def tape_upsert(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Upsert the ledger (newest load per loan) and write it as a table."""
    t = TableSource(spark, root)
    path = out or work_path(spark, f"tape_ledger-{uuid.uuid4().hex}")
    _ledger.tape_upsert(t.ledger).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(
        "loan_id", "instalment_no", "loaded_at", "due_on", "paid_on", "principal_due",
        "capital_paid", "status")


def ledger_load_replace(spark: SparkSession, root: str, out: str | None = None,
                        load_day=None) -> DataFrame:
    """Load ledger loads into a history partitioned by load day.  With
    ``load_day`` only that day's partition is replaced; without it every load
    day of the input replaces its own partition, which equals loading each day
    once."""
    from pyspark.sql import functions as F
    from creditflow.functions.dates import local_date
    t = TableSource(spark, root)
    path = out or work_path(spark, f"ledger_history-{uuid.uuid4().hex}")
    rows = t.ledger.withColumn("load_day", local_date("loaded_at"))
    if load_day is not None:
        rows = rows.where(F.col("load_day") == F.lit(load_day))
    rows = rows.dropDuplicates(["loan_id", "instalment_no", "loaded_at"])
    _sinks.replace_partitions(rows, path, "load_day")
    return spark.read.parquet(path).select("loan_id", "instalment_no", "loaded_at", "capital_paid")


# -------------------------------------------------------------- factoring

def operations_base(spark: SparkSession, root: str) -> DataFrame:
    t = TableSource(spark, root)
    return _fac.operations_base(t.requests, t.deals)


def resolve_clones(spark: SparkSession, root: str) -> DataFrame:
    t = TableSource(spark, root)
    return _fac.resolve_clones(t.requests, t.deals)


def decompose_payments(spark: SparkSession, root: str) -> DataFrame:
    t = TableSource(spark, root)
    return _fac.decompose_payments(t.payments).select(
        "payment_id", "header_id", "paid_on", "total_paid", "converted_amount", "guarantee",
        "interest", "capital", "payment_format")


def extract_notices(spark: SparkSession, root: str) -> DataFrame:
    return _fac.extract_notices(TableSource(spark, root).notices)


def latest_notified_due_date(spark: SparkSession, root: str) -> DataFrame:
    return _fac.latest_notified_due_date(TableSource(spark, root).notices)


def accrue_interest(spark: SparkSession, root: str) -> DataFrame:
    return _ftape.accrued_interest(TableSource(spark, root).requests)


def imply_dates(spark: SparkSession, root: str) -> DataFrame:
    return _ftape.imply_dates(TableSource(spark, root).requests)


def factoring_waterfall(spark: SparkSession, root: str) -> DataFrame:
    return _ftape.factoring_waterfall(TableSource(spark, root).requests).drop(
        "due_date", "financing_total")


def factoring_tape_schedule(spark: SparkSession, root: str) -> DataFrame:
    return _ftape.tape_schedule(_ftape.factoring_waterfall(TableSource(spark, root).requests))


def factoring_tape_payments(spark: SparkSession, root: str, period: int = PERIOD) -> DataFrame:
    t = TableSource(spark, root)
    return _ftape.tape_payments(t.payments, t.payment_headers, t.requests, t.fx_daily, period)


def annual_kpis(spark: SparkSession, root: str) -> DataFrame:
    return _reports.annual_kpis(TableSource(spark, root).requests)


def flag_new_recurrent(spark: SparkSession, root: str) -> DataFrame:
    return _reports.new_recurrent_sellers(TableSource(spark, root).requests)


def top_exposures(spark: SparkSession, root: str, period: int = PERIOD, k: int = 10) -> DataFrame:
    return _reports.top_exposures(TableSource(spark, root).requests, period, k)


def top_debtors_per_month(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return _reports.top_debtors_per_month(TableSource(spark, root).requests, k)


def origination_report(spark: SparkSession, root: str) -> DataFrame:
    return _reports.origination_report(TableSource(spark, root).requests)


def currency_mix(spark: SparkSession, root: str) -> DataFrame:
    return _reports.currency_mix(_reports.origination_report(TableSource(spark, root).requests))


def monthly_stock(spark: SparkSession, root: str) -> DataFrame:
    t = TableSource(spark, root)
    return _reports.monthly_stock(t.requests, t.payment_headers, t.payments)


def funding_mix(spark: SparkSession, root: str) -> DataFrame:
    t = TableSource(spark, root)
    return _funding.funding_mix(t.bids, t.requests)


def disbursement_register(spark: SparkSession, root: str) -> DataFrame:
    from pyspark.sql import functions as F
    from creditflow.functions.dates import period_of
    t = TableSource(spark, root)
    ops = _fac.operations_base(t.requests, t.deals)
    ops = _fx.with_monthly_rate(ops, period_of("disbursed_on"), _fx.monthly_rates(t.fx_daily), "_rate")
    pen = F.when(F.col("disbursed_on").isNotNull(),
                 _fx.to_pen(F.col("financed"), F.col("currency"), F.col("_rate")))
    return ops.select("code", "channel", "disbursed_on", "currency", "financed",
                      pen.alias("financed_pen"))


# ---------------------------------------------------------------- deals, companies

def parse_rates(spark: SparkSession, root: str) -> DataFrame:
    return _deals.parse_rates(TableSource(spark, root).deals)


def clean_tax_ids(spark: SparkSession, root: str) -> DataFrame:
    return _deals.clean_tax_ids(TableSource(spark, root).deals)


def invoice_lists(spark: SparkSession, root: str) -> DataFrame:
    return _deals.invoice_lists(TableSource(spark, root).deals)


def drop_superseded_deals(spark: SparkSession, root: str, stage: str = "closed") -> DataFrame:
    return _deals.drop_superseded_deals(TableSource(spark, root).deals, stage)


def latest_company(spark: SparkSession, root: str) -> DataFrame:
    return _companies.latest_company(TableSource(spark, root).companies).select(
        "tax_id", "name", "department", "updated_at")


def month_end_fx(spark: SparkSession, root: str) -> DataFrame:
    return _fx.month_end_fx(TableSource(spark, root).fx_daily)


# ------------------------------------------------------------------ cash

def parse_cash_amounts(spark: SparkSession, root: str) -> DataFrame:
    return _cash.parse_cash_amounts(TableSource(spark, root).cash_rows)


def parse_cash_dates(spark: SparkSession, root: str) -> DataFrame:
    return _cash.parse_cash_dates(TableSource(spark, root).cash_rows)


def cash_book(spark: SparkSession, root: str) -> DataFrame:
    t = TableSource(spark, root)
    return _cash.cash_book(t.cash_rows, t.fx_daily)


def ingest_workbooks(spark: SparkSession, root: str,
                     sheets: tuple[str, ...] = _workbooks.BANK_SHEETS) -> DataFrame:
    return _workbooks.bank_ledger_lines(TableSource(spark, root).workbooks, sheets)


# --------------------------------------------------------------- quality

def check_currency_mismatch(spark: SparkSession, root: str) -> DataFrame:
    t = TableSource(spark, root)
    return _quality.check_currency_mismatch(t.requests, t.deals)


def check_malformed_ids(spark: SparkSession, root: str) -> DataFrame:
    return _quality.check_malformed_ids(TableSource(spark, root).deals)


def check_month_mismatch(spark: SparkSession, root: str, since=dt.date(2019, 1, 1)) -> DataFrame:
    t = TableSource(spark, root)
    return _quality.check_month_mismatch(t.requests, t.deals, since)


def check_stale_stage(spark: SparkSession, root: str, as_of=AS_OF, days: int = 14) -> DataFrame:
    return _quality.check_stale_stage(TableSource(spark, root).deals, as_of, days)


def check_missing_inheritance(spark: SparkSession, root: str) -> DataFrame:
    t = TableSource(spark, root)
    return _quality.check_missing_inheritance(t.requests, t.deals)


def check_clone_amounts(spark: SparkSession, root: str, tolerance: float = 10) -> DataFrame:
    return _quality.check_clone_amounts(TableSource(spark, root).requests, tolerance)


def check_required_dates(spark: SparkSession, root: str) -> DataFrame:
    return _quality.check_required_dates(TableSource(spark, root).requests)


def check_duplicate_payments(spark: SparkSession, root: str) -> DataFrame:
    return _quality.check_duplicate_payments(TableSource(spark, root).payments)


def check_orphan_ledger(spark: SparkSession, root: str) -> DataFrame:
    t = TableSource(spark, root)
    return _quality.check_orphans(t.ledger, t.loans, t.payment_headers, t.requests)


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    t = TableSource(spark, root)
    checks = {
        "check_currency_mismatch": _quality.check_currency_mismatch(t.requests, t.deals),
        "check_malformed_ids": _quality.check_malformed_ids(t.deals),
        "check_month_mismatch": _quality.check_month_mismatch(t.requests, t.deals),
        "check_stale_stage": _quality.check_stale_stage(t.deals),
        "check_missing_inheritance": _quality.check_missing_inheritance(t.requests, t.deals),
        "check_clone_amounts": _quality.check_clone_amounts(t.requests),
        "check_required_dates": _quality.check_required_dates(t.requests),
        "check_duplicate_payments": _quality.check_duplicate_payments(t.payments),
        "check_orphan_ledger": _quality.check_orphans(t.ledger, t.loans, t.payment_headers,
                                                     t.requests),
        "check_finish_dates": _ledger.check_finish_dates(t.ledger, t.loans),
    }
    return _quality.quality_report(checks, errors=("check_required_dates", "check_orphan_ledger"))


def reconcile_platform_crm(spark: SparkSession, root: str) -> DataFrame:
    t = TableSource(spark, root)
    return _quality.reconcile_platform_crm(t.requests, t.deals)


# ------------------------------------------------------- factoring panels

def _online(t: TableSource, as_of) -> DataFrame:
    from creditflow.plans import factoring_panel as _fp
    return _fp.online_panel(t.requests, t.payment_headers, t.payments, t.notices, t.watch_lists,
                            t.fx_daily, t.deals, as_of)


def online_factoring_panel(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return _online(TableSource(spark, root), as_of)


def offline_factoring_panel(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    from creditflow.plans import factoring_panel as _fp
    t = TableSource(spark, root)
    return _fp.offline_panel(t.deals, t.watch_lists, t.fx_daily, t.requests, as_of)


def repurchase_panel(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    from creditflow.plans import factoring_panel as _fp
    t = TableSource(spark, root)
    return _fp.repurchase_panel(t.deals, t.watch_lists, t.fx_daily, as_of)


def _unified(t: TableSource, as_of, columns: list[str] | None = None) -> DataFrame:
    from creditflow.plans import factoring_panel as _fp
    online = _online(t, as_of)
    offline = partial(_fp.offline_panel, t.deals, t.watch_lists, t.fx_daily, t.requests, as_of)
    rep = _fp.repurchase_panel(t.deals, t.watch_lists, t.fx_daily, as_of)
    return _fp.unified_panel(online, offline, rep, columns)


def unified_factoring_panel(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return _unified(TableSource(spark, root), as_of)


def par_columns(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Portfolio at risk of every factoring operation-month by days-past-due threshold."""
    from pyspark.sql import functions as F
    panel = _unified(TableSource(spark, root), as_of)
    par = [c for c in panel.columns if re.match("par[0-9]", c)]
    names = {c: c if c.endswith("_count") else re.sub("^(par[0-9]+)", r"\1_balance", c) for c in par}
    return panel.select("code", "channel", "period", "currency", "dpd", "balance", "balance_pen",
                        *[F.col(c).alias(name) for c, name in names.items()])


def operation_status(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    t = TableSource(spark, root)
    return _months.operation_status(t.requests, t.deals, t.payment_headers, t.payments, t.watch_lists, as_of)


def audit_panel(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return _months.audit_panel(operation_status(spark, root, as_of), disbursement_register(spark, root), as_of)


def arrears_recovery(spark: SparkSession, root: str, as_of=AS_OF, history_path: str | None = None) -> DataFrame:
    """Close the month of ``as_of`` in the stored arrears report; returns the report up to it."""
    t = TableSource(spark, root)
    rows = _months.arrears_recovery(_months.platform_months(
        t.requests, t.deals, t.payment_headers, t.payments, t.watch_lists, as_of))
    path = history_path or work_path(spark, f"arrears_history-{uuid.uuid4().hex}")
    return _months_store.store_month(rows, path, as_of.year * 100 + as_of.month)


# ------------------------------------------------------------ month closes

def _period_cut(period: int) -> dt.date:
    y, m = divmod(period, 100)
    nxt = dt.date(y + (m == 12), m % 12 + 1, 1)
    return nxt - dt.timedelta(days=1)


def factoring_month_close(spark: SparkSession, root: str, period: int = PERIOD,
                          history_path: str | None = None) -> DataFrame:
    """Close ``period`` of the factoring book and return the snapshot up to it, with ``stored``.

    The month of the unified panel is appended to the history stored at ``history_path``, whose amounts stay
    as published while identities are restated.  The first close takes the earlier months from the panel.
    While a live operation lacks a required date, nothing is stored: the rows then show what the close would
    hold, and ``stored`` is false."""
    from pyspark.sql import functions as F
    from creditflow.plans import snapshots as _snap
    t = TableSource(spark, root)
    path = history_path or work_path(spark, f"factoring_history-{uuid.uuid4().hex}")
    live = _unified(t, _period_cut(period))
    history = _months_store.read_months(spark, path, until=period)
    snap = _snap.close_factoring_month(history, live, period)
    passed = _quality.check_required_dates(t.requests).isEmpty()
    if passed:
        # Identities are restated in all months, so all are written.
        _months_store.write_months(snap, path, (0, period))
        snap = _months_store.read_months(spark, path, until=period)
    return snap.withColumn("stored", F.lit(passed))


def _commission_panel(t: TableSource, as_of) -> DataFrame:
    """The unified panel with what the commission snapshot shows beside it: who sold the operation, what it
    earns, how it is funded, and the groups and sectors of its parties."""
    from pyspark.sql import functions as F
    first = t.deals.where(F.col("auction_code").isNotNull()).groupBy(F.trim("auction_code").alias("code")).agg(
        F.min_by(F.struct("owner_id", F.lower(F.trim("operation_type")).alias("operation_type")), "deal_id").alias("d"))
    earned = _reports.operation_profitability(t.requests, t.deals, t.fx_daily).select(
        "code", F.col("channel").alias("source"), "commission", "commission_pen", "all_in_rate", "profit_pen")
    panel = _unified(t, as_of)
    companies = _companies.with_sector_group(_companies.latest_company(t.companies))
    for party in ("debtor", "seller"):
        panel = look_up_through(panel, companies.select(
            F.col("tax_id").alias(f"{party}_tax_id"), F.col("sector_group").alias(f"{party}_sector"),
            F.trim("economic_group").alias(f"{party}_economic_group")), f"{party}_tax_id", "code")
    panel = _funding.funding_attribution(panel, _funding.funding_mix(t.bids, t.requests), t.deals, ("financed_pen", "balance_pen"))
    return (panel.join(t.requests.select("code", "executive", "advance"), "code", "left")
            .join(first.select("code", "d.*"), "code", "left").join(earned, "code", "left"))


# Fixed column layout of the commission snapshot.  No table holds the confirmation of invoices and the risk class yet.
COMMISSION_LAYOUT = [
    ("period", "int"), ("cut", "date"), ("code", "string"), ("channel", "string"), ("source", "string"),
    ("product", "string"), ("operation_type", "string"), ("executive", "string"), ("owner_id", "string"),
    ("debtor_tax_id", "string"), ("debtor_name", "string"), ("debtor_economic_group", "string"), ("debtor_sector", "string"),
    ("seller_tax_id", "string"), ("seller_name", "string"), ("seller_sector", "string"), ("currency", "string"),
    ("disbursed_on", "date"), ("disbursement_period", "int"), ("due_date", "date"), ("term_days", "int"), ("rate", "double"),
    ("invoice_unpaid", "decimal(18,2)"), ("advance", "decimal(18,2)"), ("financed", "decimal(18,2)"), ("financed_pen", "decimal(18,2)"),
    ("total_paid", "decimal(18,2)"), ("capital_paid", "decimal(18,2)"), ("interest_paid", "decimal(18,2)"),
    ("balance", "decimal(18,2)"), ("balance_pen", "decimal(18,2)"), ("status", "string"), ("dpd", "int"), ("dpd_band", "string"),
    ("disbursed_count", "int"), ("disbursed_amount", "decimal(18,2)"), ("disbursed_amount_pen", "decimal(18,2)"),
    ("new_debtors", "int"), ("recurrent_debtors", "int"), ("new_sellers", "int"), ("recurrent_sellers", "int"),
    *((f"par{days}_pen", "decimal(18,2)") for days in (1, 15, 30, 60, 90, 120, 180, 360)),
    ("par30", "decimal(18,2)"), ("par180", "decimal(18,2)"), ("judicial", "boolean"), ("exchange_rate", "decimal(12,6)"),
    ("commission", "decimal(18,2)"), ("commission_pen", "decimal(18,2)"), ("all_in_rate", "double"), ("profit_pen", "decimal(18,2)"),
    *((f"{amount}_pen_{funder}", "decimal(18,2)") for amount in ("financed", "balance") for funder in ("own", "fund", "crowd")),
    ("cut_year", "int"), ("cut_quarter", "int"), ("cut_month", "int"), ("cut_week", "int"), ("cut_weekday", "int"),
    ("invoices_confirmed", "string"), ("confirmation_email", "string"), ("risk_class", "string"),
]


def commission_snapshot(spark: SparkSession, root: str, period: int = PERIOD,
                        history_path: str | None = None) -> DataFrame:
    """Sales-commission snapshot up to ``period``, in its fixed layout."""
    from pyspark.sql import functions as F
    from creditflow.plans import snapshots as _snap
    t = TableSource(spark, root)
    cut = F.col("cut")
    live = _commission_panel(t, _period_cut(period)).select(
        "*", F.year(cut).alias("cut_year"), F.quarter(cut).alias("cut_quarter"), F.month(cut).alias("cut_month"),
        F.weekofyear(cut).alias("cut_week"), (F.weekday(cut) + 1).alias("cut_weekday"))
    history = spark.read.parquet(history_path) if history_path else None
    return _snap.commission_snapshot(history, live, period, COMMISSION_LAYOUT)


def lending_month_close(spark: SparkSession, root: str, period: int = PERIOD,
                        history_path: str | None = None) -> DataFrame:
    """Close ``period`` of the instalment book and return the stored history up to it.

    The month's panel with provisions, write-offs, recoveries, PEN amounts and
    vintage is written into the history at ``history_path``, replacing that
    month only.  Loans that the history or the watch lists wrote off earlier
    stay written off.  Only the first close computes the months before its own.
    """
    t = TableSource(spark, root)
    path = history_path or work_path(spark, f"lending_history-{uuid.uuid4().hex}")
    history = _months_store.read_months(spark, path)
    panel = _lending.closing_panel(t.loans, t.ledger, t.watch_lists, history, _period_cut(period))
    rows = _lending.month_close(t.loans, t.fx_daily, t.watch_lists, panel, history, period)
    return _months_store.store_month(rows, path, period)


# ------------------------------------------------------------ factoring tape

def investor_fees(spark: SparkSession, root: str) -> DataFrame:
    t = TableSource(spark, root)
    return _ftape.investor_fees(t.requests, t.investor_payouts, t.fx_daily)


def factoring_tape_loans(spark: SparkSession, root: str, period: int = PERIOD) -> DataFrame:
    t = TableSource(spark, root)
    return _ftape.tape_loans(t.requests, t.payment_headers, t.payments, t.fx_daily, period)


# Column layouts of the published factoring tape.
FACTORING_TAPE_LAYOUTS = {
    "loans": [("code", "string"), ("product", "string"), ("currency", "string"), ("status", "string"),
              ("start_on", "date"), ("maturity_on", "date"), ("closed_on", "date"), ("days", "int"),
              ("rate", "double"), ("principal_pen", "decimal(18,2)"), ("fees_pen", "decimal(18,2)"),
              ("commission_pen", "decimal(18,2)"), ("warranty_pen", "decimal(18,2)"),
              ("interest_pen", "decimal(18,2)"), ("collateral_pen", "decimal(18,2)"),
              ("outstanding_principal_pen", "decimal(18,2)"),
              ("outstanding_interest_pen", "decimal(18,2)"), ("dpd", "int"), ("zone", "string"),
              ("debtor_tax_id", "string")],
    "schedule": [("code", "string"), ("due_date", "date"), ("principal", "decimal(18,2)"),
                 ("interest", "decimal(18,2)"), ("warranty", "decimal(18,2)"),
                 ("fee", "decimal(18,2)"), ("amount", "decimal(18,2)"), ("paid_date", "date")],
    "payments": [("payment_id", "bigint"), ("code", "string"), ("paid_on", "date"),
                 ("capital", "decimal(18,2)"), ("interest", "decimal(18,2)"),
                 ("guarantee", "decimal(18,2)"), ("amount", "decimal(18,2)"),
                 ("amount_pen", "decimal(18,2)")],
}


def _factoring_tape_tables(t: TableSource, period: int) -> dict[str, DataFrame]:
    from pyspark.sql import functions as F
    from creditflow.plans import factoring_panel as _fp
    loans = _ftape.tape_loans(t.requests, t.payment_headers, t.payments, t.fx_daily, period)
    loans = cut_lineage(loans)
    zones = _companies.assign_zone(loans.select("code", "debtor_tax_id"), "debtor_tax_id",
                                   [_companies.latest_company(t.companies)]).select("code", "zone")
    loans = loans.join(zones, "code", "left")
    payments = _ftape.tape_payments(t.payments, t.payment_headers, t.requests, t.fx_daily, period)
    payments = payments.join(loans.select("code"), "code", "left_semi")
    schedule = _ftape.tape_schedule(_ftape.factoring_waterfall(t.requests)).join(
        loans.select("code", F.col("closed_on").alias("paid_date")), "code")
    panel = _fp.online_panel(t.requests, t.payment_headers, t.payments, t.notices, t.watch_lists,
                             t.fx_daily, t.deals, _period_cut(period))
    # Three tables of the tape read the panel.
    panel = store(panel.select("code", "period", "balance", "balance_pen", "dpd", "disbursement_period", "disbursed_amount_pen", "par30_pen"),
                  "tape-panel")
    tape_panel = panel.join(loans.select("code"), "code", "left_semi")
    buckets = _lending.lending_dpd_buckets(tape_panel.withColumn("balance", F.col("balance_pen")))
    default = (tape_panel.groupBy("disbursement_period").agg(
        F.sum("disbursed_amount_pen").alias("originated"),
        F.sum(F.when(F.col("period") == period, F.col("par30_pen")).otherwise(0)).alias("par30"))
        .select(F.col("disbursement_period").alias("cohort"), F.col("originated").cast("decimal(18,2)"),
                F.col("par30").cast("decimal(18,2)"),
                F.try_divide(F.col("par30").cast("double"), F.col("originated").cast("double")).alias("ratio")))
    wl = t.watch_lists.where((F.col("list_type") == "write_off") & F.col("code").isNotNull())
    write_offs = (wl.select("entry_id", "code", "period").join(
        panel.select("code", "period", "balance_pen"), ["code", "period"], "left")
        .join(payments.select("code", "paid_on", "amount_pen"), "code", "left")
        .groupBy("entry_id", "code", "period", "balance_pen")
        .agg(F.sum(F.when(F.col("paid_on") >= F.make_date(F.floor(F.col("period") / 100).cast("int"),
                                                          (F.col("period") % 100).cast("int"), F.lit(1)),
                          F.col("amount_pen")).otherwise(0)).cast("decimal(18,2)").alias("recovered_pen")))
    controls = _ftape.tape_controls(loans, payments)
    return {"loans": loans, "schedule": schedule, "payments": payments, "write_offs": write_offs,
            "dpd_buckets": buckets, "cumulative_default": default, "controls": controls}


def factoring_loan_tape(spark: SparkSession, root: str, period: int = PERIOD,
                        out: str | None = None) -> DataFrame:
    """Build and publish the factoring loan tape for ``period``; returns the
    control totals read back from the published bundle."""
    t = TableSource(spark, root)
    tables = _factoring_tape_tables(t, period)
    path = out or work_path(spark, f"factoring_tape/{period}-{uuid.uuid4().hex}")
    paths = _sinks.publish_bundle(tables, FACTORING_TAPE_LAYOUTS, path)
    return spark.read.parquet(paths["controls"])


# ------------------------------------------------------------ mortgage tape

def mortgage_panel(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    t = TableSource(spark, root)
    return _tape.mortgage_panel(t.loans, t.ledger, t.fx_daily, as_of)


def mortgage_tape_loans(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    t = TableSource(spark, root)
    return _tape.mortgage_tape_loans(t.loans, _normalized(t, True), as_of)


def assemble_mortgage_tape(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    t = TableSource(spark, root)
    return _tape.assemble_mortgage_tape(_tape.merged_tape_loans(t.loans, t.ledger, as_of))


def allocate_recoveries(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Recoveries of written-off contracts, spread over their loans.  The
    recoveries are what the ledger collected on or after each write-off:
    instalment payments count as collection, penalty payments as legal."""
    from pyspark.sql import functions as F
    from creditflow.functions.dates import period_start
    t = TableSource(spark, root)
    wl = (t.watch_lists.where((F.col("list_type") == "write_off") & F.col("contract_id").isNotNull())
          .groupBy("contract_id").agg(F.min(period_start("period")).alias("_wo_on")))
    cur = _ledger.current_ledger(t.ledger, t.loans).join(wl, "contract_id")
    after = cur.where(F.col("paid_on") >= F.col("_wo_on"))
    coll = after.groupBy("contract_id").agg(F.sum(F.coalesce("total_paid", F.lit(0)) - F.coalesce(
        "penalty_paid", F.lit(0))).alias("amount")).withColumn("source", F.lit("collection"))
    legal = after.groupBy("contract_id").agg(F.sum(F.coalesce("penalty_paid", F.lit(0))).alias("amount")
                                             ).withColumn("source", F.lit("legal"))
    spread = _tape.allocate_recoveries(t.loans, coll.unionByName(legal))
    return spread.unionByName(_tape.arbitration_recoveries(_ledger.current_ledger(t.ledger, t.loans), t.loans))


# Column layouts of the published mortgage tape.
MORTGAGE_TAPE_LAYOUTS = {
    "loans": [("loan_id", "bigint"), ("contract_id", "string"), ("customer_id", "string"),
              ("currency", "string"), ("loan_type", "string"), ("status", "string"),
              ("disbursed_on", "date"), ("maturity_on", "date"), ("closed_on", "date"),
              ("principal", "decimal(18,2)"), ("net_principal", "decimal(18,2)"),
              ("fees", "decimal(18,2)"), ("fee_share", "double"), ("total_amount", "decimal(18,2)"),
              ("interest_outstanding", "decimal(18,2)"), ("principal_overdue", "decimal(18,2)"),
              ("monthly_rate", "double"), ("collateral_usd", "double"), ("ltv", "double"),
              ("credit_situation_final", "string"), ("dpd", "int"), ("zone", "string")],
    "schedule": [("loan_id", "bigint"), ("instalment_no", "int"), ("due_date", "date"),
                 ("amount", "decimal(18,2)"), ("principal_amount", "decimal(18,2)"),
                 ("interest_amount", "decimal(18,2)"), ("fee_amount", "decimal(18,2)")],
    "payments": [("loan_id", "bigint"), ("instalment_no", "int"), ("date", "date"),
                 ("amount", "decimal(18,2)"), ("principal_amount", "decimal(18,2)"),
                 ("interest_amount", "decimal(18,2)"), ("fee_amount", "decimal(18,2)"),
                 ("penalty_amount", "decimal(18,2)"), ("renewed_amount", "decimal(18,2)")],
}


def _mortgage_tape_tables(t: TableSource, period: int) -> dict[str, DataFrame]:
    as_of = _period_cut(period)
    normalized = cut_lineage(_normalized(t, True))
    loans = _tape.assemble_mortgage_tape(_tape.merged_tape_loans(t.loans, t.ledger, as_of))
    checks = _tape.individual_checks(normalized, t.loans, as_of)
    loans = loans.join(checks.select("loan_id", "dpd"), "loan_id", "left")
    fixed = _ledger.fix_final_instalment(normalized)
    panel = _lending.lending_panel(t.loans, t.ledger, as_of)
    return {
        "loans": loans,
        "schedule": _tape.tape_schedule(fixed),
        "payments": _tape.tape_payments(normalized, period),
        "write_offs": _tape.tape_write_offs(t.watch_lists, t.loans, t.ledger, panel),
        "vintages": _lending.vintage_matrix(t.loans, panel),
        "evolution": _lending.portfolio_evolution(_lending.lending_provisions(panel)),
        "individual_checks": checks.drop("_interest_open"),
        "aggregate_checks": _tape.aggregate_checks(checks, t.loans),
    }


def mortgage_loan_tape(spark: SparkSession, root: str, period: int = PERIOD,
                       out: str | None = None) -> DataFrame:
    """Build and publish the instalment-loan tape for ``period``; returns the
    control totals read back from the published bundle."""
    t = TableSource(spark, root)
    path = out or work_path(spark, f"mortgage_tape/{period}-{uuid.uuid4().hex}")
    paths = _sinks.publish_bundle(_mortgage_tape_tables(t, period), MORTGAGE_TAPE_LAYOUTS, path)
    return spark.read.parquet(paths["aggregate_checks"])


def publish_tape_bundle(spark: SparkSession, root: str, period: int = PERIOD,
                        out: str | None = None) -> DataFrame:
    """Publish the loans, schedule and payments of the instalment tape in
    their fixed layouts (absent fields as typed nulls); returns the published
    loans table."""
    t = TableSource(spark, root)
    tables = _mortgage_tape_tables(t, period)
    path = out or work_path(spark, f"tape_bundle/{period}-{uuid.uuid4().hex}")
    paths = _sinks.publish_bundle({k: tables[k] for k in MORTGAGE_TAPE_LAYOUTS},
                                  MORTGAGE_TAPE_LAYOUTS, path)
    return spark.read.parquet(paths["loans"])


# ------------------------------------------------------------------ reports

def debtor_concentration(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return _reports.concentration(_online(TableSource(spark, root), as_of))


def exposure_by_segment(spark: SparkSession, root: str) -> DataFrame:
    t = TableSource(spark, root)
    return _reports.exposure_by_segment(t.requests, t.companies)


def classify_sector(spark: SparkSession, root: str) -> DataFrame:
    return _companies.classify_sector(TableSource(spark, root).companies)


def assign_zone(spark: SparkSession, root: str) -> DataFrame:
    """Zone of each live operation's debtor from the company master."""
    from pyspark.sql import functions as F
    t = TableSource(spark, root)
    ops = _reports.disbursed(t.requests).select("code", "debtor_tax_id")
    comp = _companies.latest_company(t.companies)
    return _companies.assign_zone(ops, "debtor_tax_id", [comp]).select(
        "code", "debtor_tax_id", "department", "province", "district", "zone")


def funding_attribution(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    t = TableSource(spark, root)
    mix = _funding.funding_mix(t.bids, t.requests)
    panel = _unified(t, as_of, ["code", "channel", "period", "currency", "financed", "balance"])
    return _funding.funding_attribution(panel, mix, t.deals)


def debtor_position(spark: SparkSession, root: str, as_of=AS_OF, debtor: str | None = None) -> DataFrame:
    t = TableSource(spark, root)
    return _reports.debtor_position(t.requests, t.payment_headers, t.bids, t.investor_payouts, t.deals, as_of, debtor)


def financing_cost_invoices(spark: SparkSession, root: str) -> DataFrame:
    t = TableSource(spark, root)
    return _fac.financing_cost_invoices(t.requests, t.deals)


def operation_profitability(spark: SparkSession, root: str) -> DataFrame:
    t = TableSource(spark, root)
    return _reports.operation_profitability(t.requests, t.deals, t.fx_daily)


def profitability_totals(spark: SparkSession, root: str) -> DataFrame:
    return _reports.profitability_totals(operation_profitability(spark, root))


def tax_disbursement_report(spark: SparkSession, root: str, year: int = 2024) -> DataFrame:
    t = TableSource(spark, root)
    return _fac.tax_disbursement_report(t.requests, t.deals, year)


def effective_due_date(spark: SparkSession, root: str, period: int = PERIOD) -> DataFrame:
    t = TableSource(spark, root)
    return _fac.effective_due_date(t.requests, t.deals, t.notices, period)


def investor_positions(spark: SparkSession, root: str) -> DataFrame:
    t = TableSource(spark, root)
    return _commercial.investor_positions(t.requests, t.bids, t.investor_payouts)


def load_targets(spark: SparkSession, root: str, loaded_at: dt.datetime | None = None) -> DataFrame:
    return _commercial.load_targets(TableSource(spark, root).targets, loaded_at or dt.datetime.now())


def target_attainment(spark: SparkSession, root: str) -> DataFrame:
    t = TableSource(spark, root)
    return _commercial.target_attainment(t.targets, t.requests, t.fx_daily)


def targets_csv(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Sales targets loaded from CSV files, with the text of broken records in ``error``.  Without a ``path``
    the table ``targets`` is exported first."""
    targets = TableSource(spark, root).targets
    if path is None:
        path = work_path(spark, f"targets_csv-{uuid.uuid4().hex}")
        _csv.write_csv(targets, path)
    return _csv.read_csv(spark, path, targets.schema, required="target_id")


def collection_times(spark: SparkSession, root: str, holidays=()) -> DataFrame:
    t = TableSource(spark, root)
    return _reports.collection_times(t.requests, t.payment_headers, t.payments, holidays)


def renewal_chains(spark: SparkSession, root: str) -> DataFrame:
    return _renewals.renewal_chains(TableSource(spark, root).loans)


def cash_forecast(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    t = TableSource(spark, root)
    operations = _months.platform_months(t.requests, t.deals, t.payment_headers, t.payments, t.watch_lists, as_of)
    return _cash.cash_forecast(_normalized(t, True), t.loans, operations, t.fx_daily, as_of)


def live_collections(spark: SparkSession, root: str, totals_path: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Take in the payments that have arrived and return the stored daily totals."""
    path = totals_path or work_path(spark, f"daily_collections-{uuid.uuid4().hex}")
    # A pattern, since a stream takes a plain path for a folder and the table can be one file.
    _live.start_daily_collections(spark, f"{root.rstrip('/')}/payments.parquet*", path, checkpoint or scratch_path(spark, "collections"),
                                  TableSource(spark, root).payments.schema).awaitTermination()
    return _months_store.read_months(spark, path).drop("period")


def portfolio_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Portfolio evolution as a report with one row per metric and one column per month."""
    monthly = portfolio_evolution(spark, root)
    return _reports.transpose_metrics(monthly, "period", [c for c in monthly.columns if c != "period"])


def register_ledger(spark: SparkSession, root: str, name: str | None = None, buckets: int | None = None) -> DataFrame:
    """The current ledger as a catalog table in buckets by loan, for jobs that join or group it by loan again and again.

    Without a ``name`` the table gets one of its own.  ``buckets`` should leave each at some hundred MB; by default
    there are as many as shuffle partitions."""
    return _sinks.register_table(_ledger.tape_upsert(TableSource(spark, root).ledger), name or f"ledger_by_loan_{uuid.uuid4().hex}",
                                 "loan_id", buckets or int(spark.conf.get("spark.sql.shuffle.partitions")))


def disbursed_to_date(spark: SparkSession, root: str, cut=AS_OF) -> DataFrame:
    """Platform operations disbursed up to ``cut`` by month, product and currency, as two views on each other."""
    run = uuid.uuid4().hex
    TableSource(spark, root).requests.createOrReplaceTempView(f"requests_{run}")
    define_view(spark, f"disbursed_{run}", f"""
        SELECT code, product, currency, coalesce(financing, financing_total) AS financed, to_date(disbursed_at - INTERVAL 5 HOURS) AS disbursed_on
        FROM requests_{run} WHERE status IN ('disbursed', 'finished') AND to_date(disbursed_at - INTERVAL 5 HOURS) <= :cut""", {"cut": cut})
    return define_view(spark, f"disbursed_by_month_{run}", f"""
        SELECT CAST(date_format(disbursed_on, 'yyyyMM') AS INT) AS period, product, currency, count(*) AS operations, sum(financed) AS financed
        FROM disbursed_{run} GROUP BY ALL""")
