"""Business calendar expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A business day runs from 05:00:00 to just before 05:00:00 the next day.
CUTOFF_HOURS = 5


def business_date(ts: Column, cutoff_hours: int = CUTOFF_HOURS) -> Column:
    """Business date of a wall-clock time: ``date(ts - cutoff)``.

    The range is half-open, so 05:00:00 starts a new day and 04:59:59.5 is
    still the previous one.
    """
    return F.to_date(ts - F.expr(f"INTERVAL {int(cutoff_hours)} HOURS"))


def business_hour(ts: Column, cutoff_hours: int = CUTOFF_HOURS) -> Column:
    """Hour of the business day: 0 is the hour starting at the cut-off."""
    return F.pmod(F.hour(ts) - F.lit(cutoff_hours), F.lit(24)).cast("int")


def month_start(d: Column) -> Column:
    return F.trunc(d, "MM")


def year_earlier(d: Column) -> Column:
    """The same calendar date a year earlier; Feb 29 becomes Feb 28."""
    return F.add_months(d, -12)


def iso_weekday(d: Column) -> Column:
    """ISO weekday, 1 = Monday .. 7 = Sunday."""
    return (F.pmod(F.dayofweek(d) + 5, F.lit(7)) + 1).cast("int")
