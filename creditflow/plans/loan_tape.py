"""Investor loan tape for instalment and mortgage-backed loans.

The tape is a bundle of tables (loans, schedule, payments, write-offs,
controls) built from the current ledger.  All tables share one normalised
ledger, so callers that build several of them should persist it once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditflow.functions.common import MONEY, money, norm_text, zero_if_null
from creditflow.functions.dates import local_date, period_of, period_start
from creditflow.operators.calendar import _date_lit
from creditflow.operators.relational import with_scalars
from creditflow.plans.ledger import current_ledger, finished_loans, population_of, with_due_amounts

DEFAULT_AS_OF = dt.date(2025, 12, 31)


def individual_checks(normalized: DataFrame, loans: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per loan: total paid, number of payments, remaining principal and DPD
    at ``as_of``; also the interest still due on its rows (``_interest_open``).

    ``normalized`` is :func:`normalize_ledger` output with ``keep_raw``.
    """
    a = _date_lit(as_of)
    paid = F.col("paid_on") <= a
    agg = normalized.groupBy("loan_id").agg(
        F.sum(F.when(paid, zero_if_null("total_paid")).otherwise(0)).alias("_tp"),
        F.count(F.when(paid & (F.col("total_paid") > 0), 1)).alias("payments"),
        F.sum(F.when(paid, zero_if_null("capital_paid")).otherwise(0)).alias("_cap"),
        F.min(F.when(F.col("paid_on").isNull() | (F.col("paid_on") > a), F.col("due_on")))
         .alias("_next_due"),
        F.sum(zero_if_null("interest_due") - zero_if_null("interest_paid")).alias("_interest_open"))
    j = agg.join(loans.select("loan_id", "principal"), "loan_id")
    remaining = F.greatest(F.col("principal") - F.col("_cap"), F.lit(0)).cast(MONEY)
    dpd = F.coalesce(F.greatest(F.datediff(a, F.col("_next_due")), F.lit(0)), F.lit(0))
    return j.select("loan_id", F.col("_tp").cast(MONEY).alias("total_paid"), "payments",
                    remaining.alias("remaining_principal"), dpd.cast("int").alias("dpd"),
                    "_interest_open")


def aggregate_checks(checks: DataFrame, loans: DataFrame) -> DataFrame:
    """Ten control totals of the tape as (metric, value) rows, computed from
    the final per-loan table so that they agree with it."""
    j = checks.join(loans.select("loan_id", "customer_id", "principal"), "loan_id")
    open_ = F.col("remaining_principal") > 0
    one = j.agg(
        F.count("*").cast("double").alias("loans"),
        F.countDistinct(F.trim("customer_id")).cast("double").alias("customers"),
        F.count(F.when(F.col("remaining_principal") == 0, 1)).cast("double").alias("closed"),
        F.count(F.when(F.col("dpd") > 90, 1)).cast("double").alias("over_90"),
        F.coalesce(F.sum("total_paid"), F.lit(0)).cast("double").alias("repaid"),
        F.coalesce(F.sum("principal"), F.lit(0)).cast("double").alias("principal_issued"),
        F.coalesce(F.sum("remaining_principal"), F.lit(0)).cast("double").alias("principal_remaining"),
        F.coalesce(F.sum(F.when(open_, F.col("_interest_open")).otherwise(0)), F.lit(0))
         .cast("double").alias("interest_remaining"),
        F.lit(0.0).alias("discounts"), F.lit(0.0).alias("fees"))
    metrics = ["loans", "customers", "closed", "over_90", "repaid", "principal_issued",
               "principal_remaining", "interest_remaining", "discounts", "fees"]
    return one.unpivot([], metrics, "metric", "value")


def tape_payments(normalized: DataFrame, period: int) -> DataFrame:
    """Instalment payments up to ``period``; zero amounts become null and rows
    with no amount at all are dropped."""
    parts = {"principal_amount": "capital_paid", "interest_amount": "interest_paid",
             "penalty_amount": "penalty_paid", "renewed_amount": "renewed_amount"}
    rows = normalized.where(F.col("paid_on").isNotNull() & (period_of("paid_on") <= period))
    rows = rows.select("loan_id", "instalment_no", F.col("paid_on").alias("date"),
                       *[F.nullif(F.col(src), F.lit(0)).cast(MONEY).alias(dst)
                         for dst, src in parts.items()])
    rows = rows.na.drop(how="all", subset=list(parts))
    amount = sum((zero_if_null(c) for c in parts), F.lit(0)).cast(MONEY)
    return rows.select("loan_id", "instalment_no", "date", amount.alias("amount"), *parts)


def tape_schedule(fixed: DataFrame) -> DataFrame:
    """Due date, amount, principal and interest of each dated instalment."""
    return fixed.where(F.col("due_on").isNotNull()).select(
        "loan_id", "instalment_no", F.col("due_on").alias("due_date"),
        F.col("instalment_fixed").alias("amount"), F.col("principal_fixed").alias("principal_amount"),
        F.col("interest").alias("interest_amount"))


def check_schedules(fixed: DataFrame, loans: DataFrame, ledger: DataFrame) -> DataFrame:
    """Loans with a suspect schedule, one row per failing test.

    ``fixed`` is :func:`fix_final_instalment` output over the normalised
    ledger with raw columns.
    """
    per_loan = fixed.groupBy("loan_id").agg(
        F.bool_or("fixed").alias("final_gap"),
        (F.sum("total_paid") > 2 * F.sum("instalment")).alias("over_collected"),
        F.sum("principal").alias("_principal"))
    per_loan = per_loan.join(loans.select("loan_id", F.col("principal").alias("_loan_principal")),
                             "loan_id")
    per_loan = per_loan.withColumn(
        "below_principal", F.col("_principal") < F.col("_loan_principal") - 1)
    loads = ledger.groupBy("loan_id", "loaded_at").agg(
        F.countDistinct("instalment_no").alias("_n"))
    changed = loads.groupBy("loan_id").agg(
        (F.min_by("_n", "loaded_at") != F.max_by("_n", "loaded_at")).alias("count_changed"))
    tests = ["final_gap", "over_collected", "below_principal"]
    a = per_loan.select("loan_id", *tests).unpivot("loan_id", tests, "test", "_fail")
    b = changed.select("loan_id", F.lit("count_changed").alias("test"),
                       F.col("count_changed").alias("_fail"))
    return a.unionByName(b).where(F.coalesce("_fail", F.lit(False))).select("loan_id", "test")


def tape_write_offs(watch_lists: DataFrame, loans: DataFrame, ledger: DataFrame,
                    panel: DataFrame) -> DataFrame:
    """Written-off contracts: each loan begun by the write-off date with a
    positive balance at that month-end, and what was collected on or after
    the write-off date."""
    entries = watch_lists.where((F.col("list_type") == "write_off") & F.col("contract_id").isNotNull())
    entries = entries.select("entry_id", "contract_id", "period",
                             period_start("period").alias("write_off_on"))
    cand = entries.join(loans.select("loan_id", "contract_id", "disbursed_on"), "contract_id")
    cand = cand.where(F.col("disbursed_on") <= F.col("write_off_on"))
    cand = cand.join(panel.select("loan_id", "period", "balance"), ["loan_id", "period"])
    cand = cand.where(F.col("balance") > 0)
    cur = current_ledger(ledger, loans).select("loan_id", "paid_on", "total_paid")
    rec = (cand.select("entry_id", "loan_id", "write_off_on").join(cur, "loan_id")
           .where(F.col("paid_on") >= F.col("write_off_on"))
           .groupBy("entry_id", "loan_id").agg(F.sum(zero_if_null("total_paid")).alias("_rec")))
    out = cand.join(rec, ["entry_id", "loan_id"], "left")
    return out.select("entry_id", "loan_id", "write_off_on", "balance",
                      F.coalesce("_rec", F.lit(0)).cast(MONEY).alias("recovered"))


# Loan types whose schedule ends with a balloon payment of the remaining
# balance (all but the fully amortising mortgage).
BALLOON_LOAN_TYPES = ["personal", "sme", "vehicle", "working_capital"]
# Collateral assumed when none is recorded: principal over the 20% down
# payment ratio, in USD at a fixed conversion rate.
COLLATERAL_DOWN_PAYMENT = 0.2
COLLATERAL_USD_RATE = 3.535
# Conversion rate used for the loan-to-value ratio.
LTV_USD_RATE = 3.6


def mortgage_panel(loans: DataFrame, ledger: DataFrame, fx_daily: DataFrame,
                   as_of=DEFAULT_AS_OF, loan_types: tuple[str, ...] = ("mortgage",)) -> DataFrame:
    """Mortgage-backed loans by month-end, from disbursement to the month in which the
    ledger was fully paid.

    Payments to date and the scheduled balance of the latest paid instalment are in PEN at
    each payment month's rate, rounded after summing; the balance is principal minus capital
    paid, in PEN at the month's own rate.
    """
    from creditflow.operators.fx import monthly_rates, to_pen, with_monthly_rate
    from creditflow.operators.running import months_with_totals, running_steps
    lo = loans.where(norm_text("loan_type").isin(*loan_types)).select("loan_id", "currency", "principal", "disbursed_on")
    rates = monthly_rates(fx_daily)
    # Other loans leave before the ledger is shuffled.
    own = ledger.join(lo.select("loan_id"), "loan_id", "left_semi")
    finished = finished_loans(own, lo).select("loan_id", "finished_on_ledger")
    paid = current_ledger(own, lo).where(F.col("paid_on").isNotNull()).select(
        "loan_id", "paid_on", "instalment_no", "capital_paid", "interest_paid", "scheduled_balance").join(
        lo.select("loan_id", "currency", "disbursed_on"), "loan_id")
    paid = with_monthly_rate(paid, period_of("paid_on"), rates, "_rate")
    factor = F.when(F.col("currency") == "USD", F.col("_rate")).otherwise(F.lit(1).cast("decimal(12,6)"))
    amounts = ["capital_paid", "interest_paid", "scheduled_balance"]
    # A payment before disbursement counts from the first month.
    events = paid.select("loan_id", period_of(F.greatest("paid_on", "disbursed_on")).alias("period"),
                         F.struct("paid_on", "instalment_no").alias("_order"), *amounts,
                         *[(F.col(c) * factor).alias(f"{c}_pen") for c in amounts])
    sums, latest = ["capital_paid", "capital_paid_pen", "interest_paid", "interest_paid_pen"], ["scheduled_balance", "scheduled_balance_pen"]
    steps = running_steps(events, ["loan_id"], sums, latest, "_order")
    p = months_with_totals(lo.join(finished, "loan_id", "left").join(steps, "loan_id", "left"), "disbursed_on", "finished_on_ledger",
                           _date_lit(as_of), sums, latest)
    p = with_monthly_rate(p, "period", rates, "_rate")
    p = p.withColumn("balance", F.greatest(F.col("principal") - F.col("capital_paid"), F.lit(0)).cast(MONEY))
    closed = F.coalesce(F.col("period") == period_of("finished_on_ledger"), F.lit(False))
    return p.select("loan_id", "period", "currency",
                    *[F.coalesce(F.round(c, 2), F.lit(0)).cast(MONEY).alias(c)
                      for name in amounts for c in (name, f"{name}_pen")],
                    "balance", to_pen("balance", "currency", "_rate").alias("balance_pen"),
                    F.when(closed, "closed").otherwise("open").alias("status"))


def _instalment_figures(as_of, rows: Column | None = None) -> Column:
    """What the tape needs of a loan's normalised instalments (only of ``rows``, if given), as one struct."""
    due = _date_lit(as_of)
    paid = F.coalesce(F.col("paid_on") <= due, F.lit(False))
    own = F.lit(True) if rows is None else rows

    def of(value: Column, where: Column = own) -> Column:
        return F.when(own & where, value)

    return F.struct(
        F.max(of(F.col("due_on"))).alias("maturity_on"),
        F.max(of(F.col("paid_on"), paid)).alias("last_paid"),
        F.sum(of(F.col("instalment"))).alias("instalments"),
        F.max_by(F.struct("balance", "principal"), of(F.col("instalment_no"))).alias("last"),
        F.bool_and(of(paid & F.coalesce(norm_text("status") == "paid", F.lit(False)))).alias("all_paid"),
        F.sum(of(zero_if_null("interest"), ~paid)).alias("unpaid_interest"),
        F.sum(of(zero_if_null("principal"), ~paid & (F.col("due_on") <= due))).alias("overdue_principal"))


def _tape_columns(loans: DataFrame, figures: DataFrame) -> DataFrame:
    """Tape loans from the master and ``figures``: ``loan_id``, a struct ``f`` of instalment figures, and columns to keep."""
    status = (F.when(F.col("renewed_id").isNotNull(), "RENEWED")
              .when(F.col("restructured_id").isNotNull(), "RESTRUCTURED")
              .when(F.col("f.all_paid"), "CLOSED").otherwise("CURRENT"))
    balloon = F.when(F.col("loan_type").isin(*BALLOON_LOAN_TYPES),
                     F.greatest(F.col("f.last.balance") - F.col("f.last.principal"), F.lit(0))).otherwise(0)
    current = status == "CURRENT"
    return loans.join(figures, "loan_id").select(
        "loan_id", "contract_id", "customer_id", "currency", "loan_type", "credit_situation",
        status.alias("status"), "disbursed_on", F.col("f.maturity_on"),
        F.when(~current, F.col("f.last_paid")).alias("closed_on"),
        (F.col("received") + F.col("fees")).cast(MONEY).alias("principal"), "fees",
        (F.col("f.instalments") + balloon).cast(MONEY).alias("total_amount"),
        F.when(current, zero_if_null("f.unpaid_interest")).otherwise(F.lit(0)).cast(MONEY).alias("interest_outstanding"),
        F.when(current, zero_if_null("f.overdue_principal")).otherwise(F.lit(0)).cast(MONEY).alias("principal_overdue"),
        "monthly_rate", *[c for c in figures.columns if c not in ("loan_id", "f")])


def mortgage_tape_loans(loans: DataFrame, normalized: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Tape loans: status by precedence (RENEWED, RESTRUCTURED, CLOSED when
    fully paid by the cut, else CURRENT), maturity (last due date), closure
    (last payment by the cut), principal (received plus fees), total
    (instalments plus a final balloon for balloon loan types) and, only for
    CURRENT loans, unpaid interest and overdue principal."""
    return _tape_columns(loans, normalized.groupBy("loan_id").agg(_instalment_figures(as_of).alias("f")))


def merged_tape_loans(loans: DataFrame, ledger: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The tape after a ledger refresh, with each loan's ``population``.

    New and refreshed loans are taken from their newest load; frozen ones stay as the baseline (the table's
    earliest load day) had them.  Both states of a loan, and which of them counts, come from one grouped
    pass, so the ledger is shuffled once."""
    day, loan = local_date("loaded_at"), Window.partitionBy("loan_id")
    rows = with_scalars(ledger, ledger.agg(F.min(day).alias("_first_day"))).withColumn("_base", day == F.col("_first_day"))
    rows = (rows.withColumn("_newest", F.col("loaded_at") == F.max("loaded_at").over(loan))
            .withColumn("_baseline", F.col("_base") & (F.col("loaded_at") == F.max(F.when(F.col("_base"), F.col("loaded_at"))).over(loan)))
            .dropDuplicates(["loan_id", "instalment_no", "loaded_at"]))
    sides = with_due_amounts(rows).groupBy("loan_id").agg(
        _instalment_figures(as_of, F.col("_newest")).alias("_new"), _instalment_figures(as_of, F.col("_baseline")).alias("_old"),
        population_of(F.col("_base")).alias("population"))
    figures = sides.select("loan_id", "population", F.when(F.col("population") == "frozen", F.col("_old")).otherwise(F.col("_new")).alias("f"))
    return _tape_columns(loans, figures)


def assemble_mortgage_tape(tape: DataFrame, collateral: DataFrame | None = None) -> DataFrame:
    """Derive fee share, net principal, collateral, loan-to-value and credit situation of tape loans."""
    t = tape
    if collateral is not None:
        t = t.join(collateral, "loan_id", "left")
    else:
        t = t.withColumn("collateral_usd", F.lit(None).cast("double"))
    missing = (F.col("principal").cast("double") / COLLATERAL_DOWN_PAYMENT
               / F.when(F.col("currency") == "USD", 1.0).otherwise(COLLATERAL_USD_RATE))
    t = t.withColumn("collateral_usd", F.coalesce(F.col("collateral_usd"), missing))
    # Per-contract figures come from grouped aggregates joined back rather
    # than windows: a revolving contract with a large share of all loans is
    # then pre-aggregated on every executor instead of sorted in one task.
    month = F.trunc("disbursed_on", "MM")
    first = t.groupBy("contract_id").agg(F.min(month).alias("_first_month"))
    t = t.join(first, "contract_id", "left")
    lent = (t.where(month == F.col("_first_month")).groupBy("contract_id")
            .agg(F.sum("principal").alias("_lent_first")))
    t = t.join(lent, "contract_id", "left")
    lent_first = F.col("_lent_first")
    situation = F.coalesce(F.col("credit_situation"),
                           F.when(F.col("loan_type") == "mortgage", "secured").otherwise("unsecured"))
    return t.select(
        "*", F.try_divide(F.col("fees").cast("double"), F.col("principal").cast("double")).alias("fee_share"),
        (F.col("principal") - F.col("fees")).cast(MONEY).alias("net_principal"),
        F.try_divide(lent_first.cast("double") / LTV_USD_RATE, F.col("collateral_usd")).alias("ltv"),
        situation.alias("credit_situation_final")).drop("_first_month", "_lent_first")


def allocate_recoveries(loans: DataFrame, recoveries: DataFrame) -> DataFrame:
    """Spread recoveries over a contract's loans by amount lent: collection
    recoveries over the loans of the contract's latest disbursement date,
    legal recoveries over all its loans.  ``recoveries`` has ``contract_id``,
    ``source`` ('collection' or 'legal') and ``amount``; each share is
    rounded to cents."""
    rec = recoveries.groupBy("contract_id", "source").agg(F.sum("amount").alias("amount"))
    newest = loans.groupBy("contract_id").agg(F.max("disbursed_on").alias("_newest_on"))
    lo = loans.select("loan_id", "contract_id", "principal", "disbursed_on").join(newest, "contract_id")
    lo = lo.withColumn("_newest", F.col("disbursed_on") == F.col("_newest_on"))
    j = lo.join(rec, "contract_id")
    j = j.where((F.col("source") == "legal") | F.col("_newest"))
    weights = j.groupBy("contract_id", "source").agg(F.sum("principal").alias("_weight"))
    j = j.join(weights, ["contract_id", "source"])
    share = F.try_divide(F.col("principal").cast("double"), F.col("_weight").cast("double"))
    return j.select("loan_id", "contract_id", "source", "principal",
                    money(F.col("amount").cast("double") * share).alias("allocated"))


# Condition of instalments that an arbitration award settled, and the payment above which it counts as such a recovery.
ARBITRATION_CONDITION = "cancelado con arbitraje"
ARBITRATION_ABOVE = 10_000


def arbitration_recoveries(current: DataFrame, loans: DataFrame) -> DataFrame:
    """What arbitration brought in per loan, in the columns of :func:`allocate_recoveries`.

    These payments are booked on the loan itself, so they are summed and not spread."""
    awarded = current.where((norm_text("assigned_condition") == ARBITRATION_CONDITION) & (F.col("total_paid") > ARBITRATION_ABOVE))
    paid = awarded.groupBy("loan_id").agg(F.sum("total_paid").cast(MONEY).alias("allocated"))
    return loans.join(paid, "loan_id").select("loan_id", "contract_id", F.lit("arbitration").alias("source"), "principal", "allocated")
