"""Cleaning of free text, tax ids and column headers."""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from creditflow.functions.common import as_col

# Accented letters and their plain forms, used to unaccent text.
ACCENTED = "áéíóúàèìòùäëïöüâêîôûñÁÉÍÓÚÀÈÌÒÙÄËÏÖÜÂÊÎÔÛÑ"
PLAIN = "aeiouaeiouaeiouaeiounAEIOUAEIOUAEIOUAEIOUN"

# Text values that stand for a missing id.
MISSING_ID_TEXT = ["None", "nan", ""]


def unaccent(c) -> Column:
    return F.translate(as_col(c), ACCENTED, PLAIN)


def strip_all(c) -> Column:
    """Trim any whitespace (tabs and no-break spaces too), not only blanks."""
    return F.regexp_replace(as_col(c), r"^[\s ]+|[\s ]+$", "")


def clean_tax_id(c) -> Column:
    """Repair a tax id damaged by spreadsheets and float conversion.

    Trim; drop a trailing ``.com`` and then a trailing ``.0``; text in float
    notation such as ``2.0100e+10`` becomes its integer digits; ``None``,
    ``nan`` and empty become null.  Leading zeros survive because digits are
    never cast unless the text is in float notation.
    """
    t = F.trim(as_col(c))
    t = F.regexp_replace(t, r"\.com$", "")
    t = F.regexp_replace(t, r"\.0$", "")
    is_float = t.rlike(r"^[0-9]+(\.[0-9]+)?[eE][+-]?[0-9]+$")
    expanded = t.try_cast("double").cast("decimal(38,0)").cast("string")
    t = F.when(is_float, expanded).otherwise(t)
    return F.when(t.isin(*MISSING_ID_TEXT), F.lit(None).cast("string")).otherwise(t)


def clean_text(c, case: str | None = None, unaccented: bool = False,
               strip_trailing_dots: bool = False) -> Column:
    """Trim, optionally unaccent, change case and drop trailing dots."""
    t = strip_all(c)
    if unaccented:
        t = unaccent(t)
    if strip_trailing_dots:
        t = F.regexp_replace(t, r"\.+$", "")
    if case == "upper":
        t = F.upper(t)
    elif case == "lower":
        t = F.lower(t)
    elif case == "title":
        t = F.initcap(t)
    return t


def normalize_header(name: str) -> str:
    """snake_case, unaccented, trimmed header name."""
    s = unicodedata.normalize("NFKD", name.strip())
    s = "".join(ch for ch in s if not unicodedata.combining(ch)).lower()
    s = re.sub(r"[^0-9a-z]+", "_", s).strip("_")
    return s
