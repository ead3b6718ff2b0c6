"""Invoice factoring: operations, clones, payments and payment notices.

Platform requests carry the operation code; CRM deals mirror them and also
hold operations that never went through the platform.  In factoring the
company is the invoice seller and the third party the debtor; in confirming
(reverse factoring) the roles swap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditflow.functions.common import MONEY, money, norm_text, zero_if_null
from creditflow.functions.dates import local_date
from creditflow.functions.finance import net_of_vat
from creditflow.functions.text import clean_tax_id

# Request statuses of operations that were paid out to the seller.
LIVE_STATUSES = ["disbursed", "finished"]
# CRM stages of deals that were paid out.
DISBURSED_STAGES = ["disbursed", "closed"]
# CRM deal names this short are placeholders, not operations.
MIN_DEAL_NAME_LENGTH = 10


def live_requests(requests: DataFrame) -> DataFrame:
    return requests.where(F.col("status").isin(*LIVE_STATUSES))


def debtor_seller(product="product", company="company_tax_id",
                  third_party="third_party_tax_id") -> tuple[Column, Column]:
    """Debtor and seller ids of a platform request by product."""
    confirming = F.col(product) == "confirming"
    debtor = F.when(confirming, F.col(company)).otherwise(F.col(third_party))
    seller = F.when(confirming, F.col(third_party)).otherwise(F.col(company))
    return debtor, seller


def financed_amount() -> Column:
    """Amount financed: the net financing, or the total when it is missing."""
    return F.coalesce(F.col("financing"), F.col("financing_total"))


def with_parties(requests: DataFrame, clean: bool = True) -> DataFrame:
    """Add ``debtor_tax_id`` and ``seller_tax_id``; ``clean`` repairs ids
    damaged by spreadsheets so that one party has one id."""
    d, s = debtor_seller()
    if clean:
        d, s = clean_tax_id(d), clean_tax_id(s)
    return requests.select("*", d.alias("debtor_tax_id"), s.alias("seller_tax_id"))


def parents_of_live(requests: DataFrame) -> DataFrame:
    """Codes that are the parent of a live split child."""
    return (live_requests(requests).where(F.col("parent_code").isNotNull())
            .select(F.col("parent_code").alias("code")).distinct())


def crm_only_deals(requests: DataFrame, deals: DataFrame) -> DataFrame:
    """Paid-out deals with a real name whose ``code`` the platform does not know."""
    crm = deals.where(
        (F.length(F.trim("deal_name")) > MIN_DEAL_NAME_LENGTH)
        & F.trim("auction_code").isNotNull()
        & norm_text("stage").isin(*DISBURSED_STAGES))
    return crm.withColumn("code", F.trim("auction_code")).join(requests.select("code"), "code", "left_anti")


def operations_base(requests: DataFrame, deals: DataFrame) -> DataFrame:
    """One row per disbursed operation from platform and CRM.

    Platform: live requests that are not the parent of a live clone.  CRM:
    deals with a real name, a code unknown to the platform and a paid-out
    stage, one per code (smallest deal id).
    """
    live = live_requests(requests).join(parents_of_live(requests), "code", "left_anti")
    d, s = debtor_seller()
    platform = live.select(
        "code", F.lit("platform").alias("channel"), F.trim(d).alias("debtor_tax_id"),
        F.trim(s).alias("seller_tax_id"), "currency", financed_amount().alias("financed"),
        local_date("disbursed_at").alias("disbursed_on"), "due_date", "commission")
    crm = (crm_only_deals(requests, deals).groupBy("code").agg(F.min_by(F.struct(
        "debtor_tax_id", "seller_tax_id", "currency", "financed", "disbursed_on", "due_date",
        "commission"), "deal_id").alias("d")))
    crm = crm.select(
        "code", F.lit("crm").alias("channel"), F.trim("d.debtor_tax_id").alias("debtor_tax_id"),
        F.trim("d.seller_tax_id").alias("seller_tax_id"), "d.currency",
        F.col("d.financed").alias("financed"), "d.disbursed_on", "d.due_date", "d.commission")
    out = platform.unionByName(crm)
    return out.withColumn("commission_net", net_of_vat("commission"))


def with_disbursement_date(ops: DataFrame, requests: DataFrame, deals: DataFrame,
                           out: str = "disbursed_on") -> DataFrame:
    """Add the disbursement date to operation rows (with ``code``,
    ``parent_code``, ``disbursed_at`` and ``planned_disbursement_at``): the
    own instant, else the parent's, else the CRM's date of the operation or
    of its parent, else the planned instants.  The dates are added as
    columns of ``ops`` itself, so callers keep one copy of their rows."""
    crm = (deals.where(F.col("auction_code").isNotNull()).groupBy("auction_code")
           .agg(F.min("disbursed_on").alias("_crm_on")))
    own = ops.join(crm.withColumnRenamed("auction_code", "code"), "code", "left")
    parent = requests.select(F.col("code").alias("parent_code"),
                             F.col("disbursed_at").alias("_p_disbursed_at"),
                             F.col("planned_disbursement_at").alias("_p_planned"))
    parent = parent.join(crm.select(F.col("auction_code").alias("parent_code"),
                                    F.col("_crm_on").alias("_p_crm_on")), "parent_code", "left")
    j = own.join(parent, "parent_code", "left")
    on = F.coalesce(local_date("disbursed_at"), local_date("_p_disbursed_at"), F.col("_crm_on"),
                    F.col("_p_crm_on"), local_date("planned_disbursement_at"), local_date("_p_planned"))
    return j.withColumn(out, on).drop("_crm_on", "_p_disbursed_at", "_p_planned", "_p_crm_on")


def resolve_clones(requests: DataFrame, deals: DataFrame) -> DataFrame:
    """Disbursement date of each live operation, inheriting from the parent
    and from the CRM for split operations; parents of live children are
    removed."""
    live = live_requests(requests).join(parents_of_live(requests), "code", "left_anti")
    own = live.select("code", "parent_code", "disbursed_at", "planned_disbursement_at")
    j = with_disbursement_date(own, requests, deals)
    return j.select("code", "parent_code", "disbursed_on",
                    F.col("parent_code").isNotNull().alias("is_clone"))


def _guarantee() -> Column:
    seller = zero_if_null("seller_amount")
    order = zero_if_null("pay_order_amount")
    return (F.when(seller > 0, seller).when((order > 0) & (zero_if_null("vat") == 0), order)
            .otherwise(F.lit(0))).cast(MONEY)


def _interest(guarantee: Column) -> Column:
    vat = zero_if_null("vat")
    paid = zero_if_null("interest_paid")
    all_zero = (paid == 0) & (zero_if_null("capital_paid") == 0) & (guarantee == 0)
    return (F.when((vat > 0) & (zero_if_null("pay_order_amount") >= 0), paid + vat)
            .when(all_zero, zero_if_null("quoted_interest"))
            .otherwise(paid)).cast(MONEY)


def distinct_payments(payments: DataFrame) -> DataFrame:
    """Payments once: repeated deliveries of a payment are identical rows."""
    return payments.dropDuplicates(["payment_id"])


def decompose_payments(payments: DataFrame, variant: str = "panel") -> DataFrame:
    """Split each payment into guarantee, interest and capital.

    ``panel``: capital is the amount converted to the operation currency
    minus quoted interest, interest adjustment and guarantee.  ``tape``:
    capital is the capital paid, or capital-with-interest minus quoted
    interest when nothing else was recorded.
    """
    p = distinct_payments(payments)
    g = _guarantee()
    p = p.select("*", g.alias("guarantee"))
    i = _interest(F.col("guarantee"))
    same = F.col("currency") == F.col("distribution_currency")
    to_pen = (F.col("currency") == "USD") & (F.col("distribution_currency") == "PEN")
    to_usd = (F.col("currency") == "PEN") & (F.col("distribution_currency") == "USD")
    amt = F.col("amount")
    converted = (F.when(same, amt)
                 .when(to_pen, money(amt.cast("double") * F.col("fx_rate")))
                 .when(to_usd, money(F.try_divide(amt.cast("double"), F.col("fx_rate")))))
    p = p.select("*", i.alias("interest"), converted.cast(MONEY).alias("converted_amount"))
    if variant == "panel":
        capital = (zero_if_null("converted_amount") - zero_if_null("quoted_interest")
                   - zero_if_null("interest_adjustment") - F.col("guarantee"))
    else:
        all_zero = ((zero_if_null("interest_paid") == 0) & (zero_if_null("capital_paid") == 0)
                    & (F.col("guarantee") == 0))
        capital = F.when(all_zero, zero_if_null("capital_with_interest")
                         - zero_if_null("quoted_interest")).otherwise(zero_if_null("capital_paid"))
    fmt = F.when(F.size("distribution") == 0, "new").otherwise("old")
    return p.select("payment_id", "header_id", local_date("paid_at").alias("paid_on"),
                    F.col("amount").alias("total_paid"), "converted_amount", "guarantee", "interest",
                    capital.cast(MONEY).alias("capital"), fmt.alias("payment_format"),
                    "new_capital", "paid_at", "currency")


def extract_notices(notices: DataFrame) -> DataFrame:
    """Operation code and notified payment date of each notice document.

    Invalid documents give nulls; extra fields and spacing do not matter.
    The date is an epoch-millisecond number under ``payment_date.$date``.
    """
    code = F.get_json_object("doc", "$.auction_code")
    millis = F.get_json_object("doc", "$.payment_date['$date']")
    ms = F.when(millis.rlike(r"^-?[0-9]+$"), millis.try_cast("bigint"))
    return notices.select("notice_id", code.alias("code"),
                          local_date(F.timestamp_millis(ms)).alias("notified_on"))


def latest_notified_due_date(notices: DataFrame) -> DataFrame:
    """Latest notified payment date per operation code."""
    n = extract_notices(notices).where(F.col("code").isNotNull() & F.col("notified_on").isNotNull())
    return n.groupBy("code").agg(F.max("notified_on").alias("notified_on"),
                                 F.count("*").alias("notices"))


# From this period notified payment dates replace the original due date.
NOTICE_POLICY_PERIOD = 202405


def _first_deal(deals: DataFrame, cols: list[str]) -> DataFrame:
    """Per operation code, columns of its deal with the smallest id."""
    d = deals.where(F.col("auction_code").isNotNull())
    g = d.groupBy(F.trim("auction_code").alias("code")).agg(
        F.min_by(F.struct(*[F.col(c) for c in cols]), "deal_id").alias("_d"))
    return g.select("code", *[F.col(f"_d.{c}").alias(c) for c in cols])


def effective_due_date(requests: DataFrame, deals: DataFrame, notices: DataFrame,
                       period: int = 202512) -> DataFrame:
    """Due date that applies to each live operation at ``period``.

    First match: the CRM-confirmed date when the operation's invoices share
    one due date (a single invoice); the confirmed date when it is later than
    the original; the latest notified payment date (from the notice policy
    period); the original due date.
    """
    live = live_requests(requests).select("code", "invoice_count", F.col("due_date").alias("original"))
    conf = _first_deal(deals, ["confirmed_due_date"])
    notified = latest_notified_due_date(notices).select("code", F.col("notified_on"))
    j = live.join(conf, "code", "left").join(notified, "code", "left")
    c = F.col("confirmed_due_date")
    single = F.coalesce(F.col("invoice_count") <= 1, F.lit(False))
    use_notice = F.lit(period >= NOTICE_POLICY_PERIOD) & F.col("notified_on").isNotNull()
    source = (F.when(c.isNotNull() & single, "confirmed_single_invoice")
              .when(c.isNotNull() & (c > F.col("original")), "confirmed_later")
              .when(use_notice, "notified").otherwise("original"))
    due = (F.when(source.startswith("confirmed"), c).when(source == "notified", F.col("notified_on"))
           .otherwise(F.col("original")))
    return j.select("code", F.col("original").alias("due_date_original"), "confirmed_due_date",
                    "notified_on", due.alias("due_date"), source.alias("source"),
                    (~due.eqNullSafe(F.col("original"))).alias("changed"))


def financing_cost_invoices(requests: DataFrame, deals: DataFrame,
                            receipts: DataFrame | None = None) -> DataFrame:
    """Financing cost of each operation with its disbursement date, the
    investor rate and, when receipts are given, its interest invoice.
    Platform operations come first; CRM operations only for codes the
    platform does not have (their cost accrues at the CRM rate over the
    term in whole 30-day months)."""
    from creditflow.functions.finance import accrue_interest
    from creditflow.functions.numbers import parse_rate
    ops = operations_base(requests, deals)
    plat = live_requests(requests).select("code", "financing_cost", "investor_rate", "interest_rate")
    crm = _first_deal(deals, ["rate_text", "financed", "disbursed_on", "due_date"])
    crm = crm.select("code", accrue_interest("financed", parse_rate("rate_text"),
                                             F.datediff("due_date", "disbursed_on"), whole_months=True)
                     .alias("_crm_cost"), parse_rate("rate_text").alias("_crm_rate"))
    j = ops.join(plat, "code", "left").join(crm, "code", "left")
    out = j.select("code", "channel", "disbursed_on", "currency",
                   F.when(F.col("channel") == "platform", F.col("financing_cost"))
                    .otherwise(F.col("_crm_cost")).cast(MONEY).alias("financing_cost"),
                   F.when(F.col("channel") == "platform", F.col("interest_rate"))
                    .otherwise(F.col("_crm_rate")).alias("rate"),
                   "investor_rate")
    if receipts is not None:
        inv = (receipts.where(norm_text("concept") == "interest").groupBy("code")
               .agg(F.min_by("receipt_code", "issued_at").alias("interest_invoice")))
        return out.join(inv, "code", "left")
    return out.withColumn("interest_invoice", F.lit(None).cast("string"))


def tax_disbursement_report(requests: DataFrame, deals: DataFrame, year: int,
                            receipts: DataFrame | None = None) -> DataFrame:
    """Disbursements of one year with parties, invoice list, operation type
    and commission invoice; platform rows first, then CRM-only rows."""
    from creditflow.plans.deals import invoice_lists
    ops = operations_base(requests, deals).where(F.year("disbursed_on") == year)
    names = live_requests(requests).select(
        "code", F.when(F.col("product") == "confirming", F.col("company_name"))
        .otherwise(F.col("third_party_name")).alias("debtor_name"),
        F.when(F.col("product") == "confirming", F.col("third_party_name"))
        .otherwise(F.col("company_name")).alias("seller_name"), "product")
    crm = _first_deal(deals, ["debtor_name", "seller_name", "product", "operation_type"])
    inv = invoice_lists(deals).select(F.trim("code").alias("code"), "invoices")
    j = ops.join(names, "code", "left").join(crm.select(
        "code", F.col("debtor_name").alias("_dn"), F.col("seller_name").alias("_sn"),
        F.col("product").alias("_pr"), F.lower(F.trim("operation_type")).alias("operation_type")),
        "code", "left").join(inv, "code", "left")
    out = j.select("code", "channel", "disbursed_on", "debtor_tax_id",
                   F.coalesce("debtor_name", "_dn").alias("debtor_name"), "seller_tax_id",
                   F.coalesce("seller_name", "_sn").alias("seller_name"),
                   F.coalesce("product", "_pr").alias("product"),
                   F.coalesce("operation_type", F.lit("regular")).alias("operation_type"),
                   "currency", "financed", "commission", "commission_net", "invoices",
                   F.when(F.col("channel") == "platform", 0).otherwise(1).alias("channel_order"))
    if receipts is not None:
        com = (receipts.where(norm_text("concept") == "commission").groupBy("code")
               .agg(F.min_by("receipt_code", "issued_at").alias("commission_invoice")))
        out = out.join(com, "code", "left")
    else:
        out = out.withColumn("commission_invoice", F.lit(None).cast("string"))
    return out
