"""Funding: who financed each operation, and attribution of balances."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.functions.common import MONEY, norm_text
from creditflow.plans.factoring import financed_amount

# Investor ids of the managed funds start with this prefix; the lender's own
# balance sheet bids under its own id.
FUND_PREFIX = "FONDO-"
OWN_INVESTOR = "PROPIO"
CLASSES = ["crowd", "fund", "own"]


def investor_class(investor="investor") -> F.Column:
    i = F.col(investor)
    return (F.when(i.startswith(FUND_PREFIX), "fund").when(i == OWN_INVESTOR, "own")
            .otherwise("crowd"))


def funding_mix(bids: DataFrame, requests: DataFrame) -> DataFrame:
    """Winning bids per operation split by investor class, with a label such
    as 'FULL fund' or 'crowd 60% / fund 40%' and a check against the amount
    financed."""
    won = bids.where(norm_text("status") == "won").select(
        "request_id", "amount", investor_class().alias("cls"))
    r = requests.select("request_id", "code", financed_amount().alias("_financed"))
    j = won.join(r, "request_id")
    g = j.groupBy("request_id", "code", "_financed").agg(
        *[F.coalesce(F.sum(F.when(F.col("cls") == c, F.col("amount"))), F.lit(0)).cast(MONEY).alias(c)
          for c in CLASSES])
    g = g.select("*", (F.col("crowd") + F.col("fund") + F.col("own")).cast(MONEY).alias("total"))
    full = None
    for c in CLASSES:
        cond = (F.col(c) == F.col("total")) & (F.col("total") != 0)
        full = F.when(cond, F.lit(f"FULL {c}")) if full is None else full.when(cond, F.lit(f"FULL {c}"))
    parts = [F.when(F.col(c) != 0, F.concat(
        F.lit(f"{c} "), F.round(F.col(c) * 100 / F.col("total"), 0).cast("int").cast("string"),
        F.lit("%"))) for c in CLASSES]
    label = full.otherwise(F.concat_ws(" / ", *parts))
    matches = F.abs(F.col("total") - F.col("_financed")) < 1
    return g.select("code", *CLASSES, "total", label.alias("label"), matches.alias("matches"))


def funding_attribution(panel: DataFrame, mix: DataFrame, deals: DataFrame,
                        amount_cols: tuple[str, ...] = ("financed", "balance")) -> DataFrame:
    """Split each operation-month's amounts by funding shares.

    Shares come from the winning bids; operations without bids fall back to
    the CRM's funding source, else to crowd for platform operations and the
    managed fund for the others.
    """
    shares = mix.select("code", *[F.try_divide(F.col(c).cast("double"), F.col("total").cast("double"))
                                  .alias(f"_{c}") for c in CLASSES])
    src = (deals.where(F.col("auction_code").isNotNull() & F.col("funding_source").isNotNull())
           .groupBy(F.col("auction_code").alias("code"))
           .agg(F.min_by(norm_text("funding_source"), "deal_id").alias("_source")))
    j = panel.join(shares, "code", "left").join(src, "code", "left")
    default = F.when(F.col("channel") == "online", "crowd").otherwise("fund")
    fallback = F.coalesce(
        F.when(F.col("_source").contains("fond") | F.col("_source").contains("fund"), "fund")
         .when(F.col("_source").contains("propio") | F.col("_source").contains("own"), "own")
         .when(F.col("_source").isNotNull(), "crowd"),
        default)
    has_bids = F.col("_crowd").isNotNull()
    out = j.select("*", *[F.when(has_bids, F.col(f"_{c}")).otherwise(
        F.when(fallback == c, 1.0).otherwise(0.0)).alias(f"share_{c}") for c in CLASSES])
    cols = []
    for a in amount_cols:
        for c in CLASSES:
            cols.append(F.round((F.col(a).cast("double") * F.col(f"share_{c}")).cast("decimal(38,10)"), 2)
                        .cast(MONEY).alias(f"{a}_{c}"))
    out = out.select("*", F.when(has_bids, "bids").when(F.col("_source").isNotNull(), "crm")
                     .otherwise("default").alias("share_source"), *cols)
    return out.drop(*[f"_{c}" for c in CLASSES], "_source")
