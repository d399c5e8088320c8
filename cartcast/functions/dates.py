"""Date expressions for calendar days, label cutoffs and sales weeks."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartcast.functions.cells import DATE_PATTERN, matches


def purchase_date() -> Column:
    """Return the calendar date of a purchase."""
    return F.col("time_date").cast("date")


def purchased_on_or_before(end_date: date) -> Column:
    """Check whether the purchase date is on or before ``end_date``."""
    return F.col("time_date") < start_of_day(end_date + timedelta(days=1))


def purchased_after(day: date) -> Column:
    """Check whether the purchase date is strictly after ``day``."""
    return F.col("time_date") >= start_of_day(day + timedelta(days=1))


def purchased_within(days: int, end_date: date) -> Column:
    """Check whether a purchase falls in the ``days`` calendar days up to and including ``end_date``."""
    return purchased_after(end_date - timedelta(days=days)) & purchased_on_or_before(
        end_date
    )


def cutoff_of(text: Column) -> Column:
    """Parse the date prefix of a link row's ``time_date``, returning null if it is not a valid date."""
    date_prefix = F.left(text, F.lit(len("yyyy-MM-dd")))
    return F.when(matches(date_prefix, DATE_PATTERN), date_prefix.try_cast("date"))


def week_end(day: Column) -> Column:
    """Return the Monday that ends the sales week of ``day``; weeks run from Tuesday to Monday."""
    return F.next_day(F.date_sub(day, 1), "Mon")


def week_cutoff(day: Column) -> Column:
    """Return the latest Monday strictly before ``day``, i.e. the cutoff whose label window includes it."""
    return F.date_sub(week_end(day), 7)


def start_of_day(day: date) -> Column:
    """Return midnight at the start of ``day`` as ``timestamp_ntz``."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")
