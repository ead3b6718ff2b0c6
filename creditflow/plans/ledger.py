"""The instalment ledger: current rows, normalisation and loan-level facts.

The ledger arrives in loads; a later load restates all instalments of the
loans it carries.  Every job reads the *current* ledger: per loan, the rows of
its newest load, identical rows once, and only loans known to the master.

Scale: the ledger is the largest table.  It is shuffled once, by ``loan_id``;
the dedup and the per-loan aggregates that follow are clustered on
``loan_id`` (plus other columns) and reuse that partitioning.  A revolving
contract can hold a large share of all rows, but it spreads over many loans,
so ``loan_id`` is a well balanced key where ``contract_id`` is not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditflow.functions.common import MONEY, norm_text, zero_if_null
from creditflow.functions.dates import local_date
from creditflow.operators.fx import monthly_rates, to_pen, with_monthly_rate
from creditflow.operators.relational import with_scalars
from creditflow.functions.dates import period_of

# Largest gap between the scheduled balance and the principal of the last
# instalment that is left uncorrected.
FINAL_GAP_TOLERANCE = 50


def newest_load(ledger: DataFrame) -> DataFrame:
    """Per loan, the rows of its newest load, identical rows once."""
    w = Window.partitionBy("loan_id")
    cur = (ledger.withColumn("_newest", F.max("loaded_at").over(w))
                 .where(F.col("loaded_at") == F.col("_newest")).drop("_newest"))
    # Rows equal in loan, instalment and load stamp are copies of one another.
    return cur.dropDuplicates(["loan_id", "instalment_no", "loaded_at"])


def current_ledger(ledger: DataFrame, loans: DataFrame) -> DataFrame:
    """Newest load per loan, duplicates once, loans missing from ``loans``
    dropped."""
    return newest_load(ledger).join(loans.select("loan_id"), "loan_id", "left_semi")


def with_due_amounts(ledger: DataFrame) -> DataFrame:
    """``ledger`` with ``principal``, ``interest`` and ``balance``: revised figures where given, deferred parts added."""
    return ledger.select(
        "*", (F.coalesce("revised_principal", "principal_due") + zero_if_null("deferred_principal")).cast(MONEY).alias("principal"),
        (F.coalesce("revised_interest", "interest_due") + zero_if_null("deferred_interest")).cast(MONEY).alias("interest"),
        F.coalesce("revised_balance", "scheduled_balance").cast(MONEY).alias("balance"))


def normalize_ledger(ledger: DataFrame, loans: DataFrame, fx_daily: DataFrame,
                     keep_raw: bool = False) -> DataFrame:
    """One clean row per loan and instalment of the current ledger.

    Deferred parts are added to principal and interest, revised figures are
    preferred to the original ones, and USD figures get PEN equivalents at the
    rate of the loan's origination month (or the latest earlier quoted month).
    """
    cur = current_ledger(ledger, loans)
    lo = loans.select("loan_id", F.col("disbursed_on").alias("_disbursed_on"),
                      F.col("principal").alias("loan_principal"))
    rates = monthly_rates(fx_daily)
    n = cur.join(lo, "loan_id")
    n = with_monthly_rate(n, period_of("_disbursed_on"), rates, "_rate")
    n = with_due_amounts(n)
    n = n.select("*",
                 to_pen(F.col("principal"), F.col("currency"), F.col("_rate")).alias("principal_pen"),
                 to_pen(F.col("interest"), F.col("currency"), F.col("_rate")).alias("interest_pen"),
                 to_pen(F.col("balance"), F.col("currency"), F.col("_rate")).alias("balance_pen"))
    cols = ["loan_id", "instalment_no", "due_on", "paid_on", "principal", "interest", "balance",
            "principal_pen", "interest_pen", "balance_pen"]
    if keep_raw:
        extra = ["contract_id", "currency", "status", "instalment", "total_paid", "capital_paid",
                 "interest_paid", "penalty_paid", "renewed_amount", "interest_due",
                 "loaded_at", "loan_principal"]
        cols = cols + extra
    return n.select(*cols)


def finished_loans(ledger: DataFrame, loans: DataFrame, mode: str = "all") -> DataFrame:
    """Loans whose every current instalment is paid (a null status is not
    paid), or with ``mode='any'`` whose any instalment is; the finish date is
    the last payment."""
    cur = current_ledger(ledger, loans)
    paid = F.coalesce(norm_text("status") == "paid", F.lit(False))
    agg = cur.groupBy("loan_id").agg(
        (F.bool_and(paid) if mode == "all" else F.bool_or(paid)).alias("_all_paid"),
        F.max("paid_on").alias("finished_on_ledger"),
        F.countDistinct("instalment_no").cast("int").alias("instalments"))
    return agg.where("_all_paid").drop("_all_paid")


def check_finish_dates(ledger: DataFrame, loans: DataFrame) -> DataFrame:
    """Loans whose declared finish date disagrees with the ledger: finished
    per ledger but a different (or no) declared date, or declared finished
    while the ledger still has open instalments."""
    fl = finished_loans(ledger, loans).select("loan_id", "finished_on_ledger",
                                              F.lit(True).alias("_done"))
    j = loans.select("loan_id", "finished_on").join(fl, "loan_id", "left")
    done = F.coalesce(F.col("_done"), F.lit(False))
    bad = ((done & ~F.col("finished_on").eqNullSafe(F.col("finished_on_ledger")))
           | (F.col("finished_on").isNotNull() & F.col("finished_on_ledger").isNull()))
    return j.where(bad).select("loan_id", "finished_on", "finished_on_ledger")


def fix_final_instalment(normalized: DataFrame, tolerance: float = FINAL_GAP_TOLERANCE) -> DataFrame:
    """On each loan's last instalment, a gap between balance and principal
    above ``tolerance`` is added to principal and instalment.

    ``normalized`` is :func:`normalize_ledger` output with ``keep_raw``.
    """
    w = Window.partitionBy("loan_id")
    last = F.col("instalment_no") == F.max("instalment_no").over(w)
    gap = F.col("balance") - F.col("principal")
    fixed = last & (gap > tolerance)
    return normalized.select(
        "*",
        F.when(fixed, (F.col("principal") + gap).cast(MONEY)).otherwise(F.col("principal"))
         .alias("principal_fixed"),
        F.when(fixed, (F.col("instalment") + gap).cast(MONEY)).otherwise(F.col("instalment"))
         .alias("instalment_fixed"),
        F.coalesce(fixed, F.lit(False)).alias("fixed"))


def population_of(base: F.Column) -> F.Column:
    """A loan's population by its ledger rows, ``base`` telling which are of the baseline.

    'new': only in later loads; 'refreshed': in both, with some baseline
    instalment not paid; 'frozen': otherwise."""
    not_paid = ~F.coalesce(norm_text("status") == "paid", F.lit(False))
    return (F.when(F.bool_and(~base), "new")
            .when(F.bool_or(~base) & F.bool_or(base & not_paid), "refreshed").otherwise("frozen"))


def split_tape_population(ledger: DataFrame) -> DataFrame:
    """Classify each ledger loan against the earliest load day of the table."""
    day = local_date("loaded_at")
    tagged = with_scalars(ledger, ledger.agg(F.min(day).alias("_first_day")))
    return tagged.groupBy("loan_id").agg(population_of(day == F.col("_first_day")).alias("population"))


def tape_upsert(ledger: DataFrame) -> DataFrame:
    """Replace all rows of each refreshed loan by its newest load; loans with a
    single load pass unchanged.  Idempotent."""
    return newest_load(ledger)


def load_changes(ledger: DataFrame) -> DataFrame:
    """Instalments that differ between each loan's newest load and the one before it."""
    loan = Window.partitionBy("loan_id")
    rows = ledger.withColumn("_newest", F.max("loaded_at").over(loan))
    rows = rows.withColumn("_before", F.max(F.when(F.col("loaded_at") < F.col("_newest"), F.col("loaded_at"))).over(loan))
    rows = rows.where(F.col("loaded_at") >= F.col("_before"))
    compared = sorted(set(ledger.columns) - {"loan_id", "instalment_no", "loaded_at"})
    is_new = F.col("loaded_at") == F.col("_newest")
    sides = rows.groupBy("loan_id", "instalment_no").agg(
        F.first(F.when(is_new, F.struct(*compared)), ignorenulls=True).alias("new"),
        F.first(F.when(~is_new, F.struct(*compared)), ignorenulls=True).alias("old"))
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in compared]))
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(F.size("_columns") > 0, "changed"))
    def difference(c):
        return (zero_if_null(f"new.{c}") - zero_if_null(f"old.{c}")).cast(MONEY)
    return (sides.withColumn("_columns", differing).withColumn("change", change).where(F.col("change").isNotNull())
            .select("loan_id", "instalment_no", "change",
                    F.when(F.col("change") == "changed", F.array_join("_columns", ",")).alias("changed_columns"),
                    difference("capital_paid").alias("capital_change"), difference("total_paid").alias("total_change")))
