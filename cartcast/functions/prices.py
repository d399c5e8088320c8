"""Three validity rules for the ``price`` column; each returns null for the prices it excludes."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(number: Column) -> Column:
    """Return the number, or null if it is NaN or infinite."""
    return F.when(F.abs(number) < float("inf"), number)


def non_nan_price() -> Column:
    """Return the price, or null if it is NaN. Zero and negative prices are kept."""
    return F.when(~F.isnan("price"), F.col("price"))


def finite_price() -> Column:
    """Return the price, or null if it is NaN or infinite."""
    return finite_or_null(F.col("price"))


def positive_price() -> Column:
    """Return the price if it is finite and positive, otherwise null."""
    return F.when(F.col("price") > 0, finite_price())


def sum_or_zero(amount: Column) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(amount), F.lit(0))
