"""Dates written as text in several formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from creditflow.functions.common import as_col


def _iso(y, m, d) -> Column:
    return F.try_to_date(F.concat_ws("-", y, F.lpad(m, 2, "0"), F.lpad(d, 2, "0")), "yyyy-MM-dd")


def parse_date_text(c) -> Column:
    """Date from text in ``d/M/yyyy`` (day first), ``yyyy-MM-dd`` or ``yyyyMMdd``.

    The text is trimmed and a trailing time of day is ignored.  The first
    format that yields a real calendar date wins; impossible dates such as
    ``31/02/2024`` and empty text are null.
    """
    t = F.regexp_replace(F.trim(as_col(c)), r"[ T]+[0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?$", "")
    dmy = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
    ymd = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$"
    compact = r"^([0-9]{4})([0-9]{2})([0-9]{2})$"
    first = F.when(t.rlike(dmy), _iso(F.regexp_extract(t, dmy, 3), F.regexp_extract(t, dmy, 2),
                                      F.regexp_extract(t, dmy, 1)))
    second = F.when(t.rlike(ymd), _iso(F.regexp_extract(t, ymd, 1), F.regexp_extract(t, ymd, 2),
                                       F.regexp_extract(t, ymd, 3)))
    third = F.when(t.rlike(compact), _iso(F.regexp_extract(t, compact, 1),
                                          F.regexp_extract(t, compact, 2),
                                          F.regexp_extract(t, compact, 3)))
    return F.coalesce(first, second, third)
