"""Invoice date parsing and calendar parts.

Exports write ``InvoiceDate`` as text in one of two forms:

* ``M/d/yyyy H:mm`` - month, day and hour with one or two digits, minutes two;
* ``yyyy-MM-dd HH:mm:ss``.

The first form is tried first.  Parsing is done on the wall-clock fields with
``try_make_timestamp_ntz``, so the result is a local timestamp without zone
that does not depend on the session time zone, and an impossible date such as
``2/30/2026`` gives null instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two accepted InvoiceDate forms as anchored patterns; groups are
# month, day, year, hour, minute for the first and year, month, day, hour,
# minute, second for the second.
US_FORM = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})$"
ISO_FORM = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$"

SEASONS = {
    "Winter": (12, 1, 2),
    "Spring": (3, 4, 5),
    "Summer": (6, 7, 8),
}


def _int(c: Column) -> Column:
    return c.try_cast("int")


def parse_invoice_date(text: Column) -> Column:
    """``timestamp_ntz`` for text in either form, null otherwise.

    One anchored pattern checks the shape; the fields are then cut out with
    ``substring_index`` and ``substring``, which cost far less than a regex
    group per field.
    """
    # M/d/yyyy H:mm
    date_part = F.substring_index(text, " ", 1)
    time_part = F.substring_index(text, " ", -1)
    us = F.try_make_timestamp_ntz(
        _int(F.substring_index(date_part, "/", -1)),
        _int(F.substring_index(date_part, "/", 1)),
        _int(F.substring_index(F.substring_index(date_part, "/", 2), "/", -1)),
        _int(F.substring_index(time_part, ":", 1)),
        _int(F.substring_index(time_part, ":", -1)),
        F.lit(0),
    )
    us_minute = _int(F.substring_index(time_part, ":", -1))
    # yyyy-MM-dd HH:mm:ss
    iso = F.try_make_timestamp_ntz(
        _int(F.substring(text, 1, 4)),
        _int(F.substring(text, 6, 2)),
        _int(F.substring(text, 9, 2)),
        _int(F.substring(text, 12, 2)),
        _int(F.substring(text, 15, 2)),
        _int(F.substring(text, 18, 2)),
    )
    iso_ok = (_int(F.substring(text, 15, 2)) < 60) & (_int(F.substring(text, 18, 2)) < 60)
    # A minute or second of 60 would roll over instead of failing.
    return F.when(text.rlike(US_FORM), F.when(us_minute < 60, us)).when(
        text.rlike(ISO_FORM), F.when(iso_ok, iso)
    )


def day_of_week(ts: Column, profile: str) -> Column:
    """Dashboard: Monday 0 .. Sunday 6.  Batch: Sunday 1 .. Saturday 7."""
    if profile == "dashboard":
        return F.weekday(ts)
    if profile == "batch":
        return F.dayofweek(ts)
    raise ValueError(f"unknown profile {profile!r}")


def season(month: Column) -> Column:
    """Winter, Spring, Summer; any other month, null included, is Autumn."""
    expr = None
    for name, months in SEASONS.items():
        cond = month.isin(*months)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise("Autumn")


def year_month(ts: Column) -> Column:
    """Month label such as ``2026-03``."""
    return F.date_format(ts, "yyyy-MM")
