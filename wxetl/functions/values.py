"""Value tests and aggregates that treat NaN like a missing value."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def counted(c) -> Column:
    """True when a measure is present: neither null nor NaN."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & ~F.isnan(c)


def value_or_null(c) -> Column:
    """The measure when counted, else null, so built-in aggregates skip NaN too."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(counted(c), c)


def mean_counted(c) -> Column:
    return F.avg(value_or_null(c).cast("double"))


def sum_counted(c) -> Column:
    return F.sum(value_or_null(c).cast("double"))


def min_counted(c) -> Column:
    return F.min(value_or_null(c))


def max_counted(c) -> Column:
    return F.max(value_or_null(c))


def count_counted(c) -> Column:
    return F.count(value_or_null(c))


def month_index(year, month) -> Column:
    """Months since year 0, so consecutive calendar months differ by one."""
    y = F.col(year) if isinstance(year, str) else year
    m = F.col(month) if isinstance(month, str) else month
    return y.cast("long") * 12 + (m.cast("long") - 1)


def index_year(idx: Column) -> Column:
    return F.floor(idx / 12).cast("int")


def index_month(idx: Column) -> Column:
    return (F.pmod(idx, F.lit(12)) + 1).cast("int")
