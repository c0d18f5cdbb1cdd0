"""Date masks.

Spark patterns are case-sensitive: ``MM`` is the month and ``mm`` the minute,
so a mask copied from another dialect as ``dd/mm/yyyy`` silently parses the
wrong month.  The masks used by the jobs are named here once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two-digit day, two-digit month, four-digit year, separated by '/'.
DAY_MONTH_YEAR = "dd/MM/yyyy"
# ISO calendar date.
YEAR_MONTH_DAY = "yyyy-MM-dd"


def to_day_month_year(c: Column) -> Column:
    return F.date_format(c, DAY_MONTH_YEAR)


def parse_day_month_year(c: Column) -> Column:
    return F.to_date(c, DAY_MONTH_YEAR)
