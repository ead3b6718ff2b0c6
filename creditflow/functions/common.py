"""Small helpers for building column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(expr) -> Column:
    """Round half up to cents and type as ``decimal(18,2)``.

    Doubles are first fixed at ten decimals so that the cent rounding is a
    decimal half-up rounding, independent of binary representation noise.
    """
    c = as_col(expr)
    return F.round(c.cast("decimal(38,10)"), 2).cast(MONEY)


def zero_if_null(c) -> Column:
    return F.coalesce(as_col(c), F.lit(0))


def norm_text(c) -> Column:
    """Trimmed and lower-cased text, for comparing codes and statuses."""
    return F.lower(F.trim(as_col(c)))
