"""Finance formulas and banding rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from creditflow.functions.common import as_col, money

# Value-added tax rate applied to commissions.
VAT_RATE = 0.18

# Days-past-due bands: inclusive upper edges, then one open band.
FACTORING_DPD_EDGES = [0, 15, 30, 60, 90, 120, 180, 365]
FACTORING_TERM_EDGES = [30, 60, 90]
LENDING_DPD_EDGES = [0, 8, 30, 60, 90, 120, 150, 240, 360, 1094]
TAPE_DPD_EDGES = [0, 7, 14, 30, 60, 90, 120, 180]
SUMMARY_DPD_EDGES = [0, 30, 60, 90, 120]
# Company-ranking bands: 0 means unranked; no open band after 10000.
RANKING_EDGES = [0, 500, 1000, 2000, 5000, 10000]

# Portfolio-at-risk thresholds: balance counts when DPD > n.
FACTORING_PAR_THRESHOLDS = [0, 15, 30, 60, 90, 120, 180, 360]
LENDING_PAR_THRESHOLDS = [0, 15, 30, 60, 90, 120, 150, 180, 360]

# Provision grid: (inclusive DPD upper edge, risk class, provision rate);
# the last class applies above the last edge.
PROVISION_GRID = [(8, "Normal", "0.01"), (30, "CPP", "0.05"), (60, "Deficiente", "0.25"),
                  (120, "Dudoso", "0.60")]
PROVISION_ABOVE = ("Perdida", "1.00")

# Days after which a loan more than this late is written off.
WRITE_OFF_DPD = 150


def range_labels(edges: list[int], open_band: bool = True) -> list[str]:
    """Labels ``'0'``, ``'1-8'``, ``'9-30'``, ... ``'>1094'`` for edges."""
    labels = []
    prev = None
    for e in edges:
        if prev is None:
            labels.append(str(e))
        else:
            labels.append(f"{prev + 1}-{e}")
        prev = e
    if open_band:
        labels.append(f">{edges[-1]}")
    return labels


def assign_band(value, edges: list, labels: list[str] | None = None,
                open_band: bool = True) -> Column:
    """Label of the first band whose inclusive upper edge holds ``value``.

    Null stays null; with ``open_band`` a final label catches values above the
    last edge.
    """
    v = as_col(value)
    labels = labels or range_labels(edges, open_band)
    expr = None
    for edge, label in zip(edges, labels):
        expr = (F.when(v <= edge, F.lit(label)) if expr is None
                else expr.when(v <= edge, F.lit(label)))
    if open_band and len(labels) > len(edges):
        expr = expr.when(v.isNotNull(), F.lit(labels[len(edges)]))
    return expr


def accrue_interest(principal, rate, days, whole_months: bool = False) -> Column:
    """Compound interest ``P * ((1 + r)^(d/30) - 1)`` rounded to cents.

    With ``whole_months`` the exponent is the whole number of 30-day months.
    """
    d = as_col(days)
    months = F.floor(d / 30) if whole_months else d / 30.0
    p = as_col(principal).cast("double")
    return money(p * (F.pow(1 + as_col(rate), months) - 1))


def implied_days(principal, interest, rate) -> Column:
    """Days that make ``interest`` accrue on ``principal`` at a monthly rate:
    ``round_half_even(30 * ln(1 + I/P) / ln(1 + r))``."""
    ratio = F.try_divide(as_col(interest).cast("double"), as_col(principal).cast("double"))
    return F.bround(30 * F.log(1 + ratio) / F.log(1 + as_col(rate)), 0).cast("int")


def net_of_vat(amount, vat_rate: float = VAT_RATE) -> Column:
    return money(as_col(amount) / F.lit(1 + vat_rate).cast("decimal(10,4)"))


def provision_class(dpd) -> tuple[Column, Column]:
    """Risk class and provision rate (``decimal(5,2)``) from days past due."""
    d = as_col(dpd)
    cls = None
    rate = None
    for edge, name, r in PROVISION_GRID:
        cls = F.when(d <= edge, F.lit(name)) if cls is None else cls.when(d <= edge, F.lit(name))
        rate = (F.when(d <= edge, F.lit(r)) if rate is None else rate.when(d <= edge, F.lit(r)))
    cls = cls.otherwise(F.lit(PROVISION_ABOVE[0]))
    rate = rate.otherwise(F.lit(PROVISION_ABOVE[1])).cast("decimal(5,2)")
    return cls, rate
