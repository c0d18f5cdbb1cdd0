"""Text normalisation for join keys and printable labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by trimming: space, tab, line feed, carriage return,
# form feed and vertical tab.
WHITESPACE = " \t\n\r\f\u000b"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c) -> Column:
    """Strip surrounding white space; inner spaces stay."""
    return F.trim(_col(c), F.lit(WHITESPACE))


def person_key(c) -> Column:
    """National-id key as typed by hand: trimmed and upper-cased."""
    return F.upper(trim_space(c))


def city_key(c) -> Column:
    """City or colour compared loosely: trimmed and lower-cased; accents count."""
    return F.lower(trim_space(c))


def concat_keeping_literals(*parts) -> Column:
    """Concatenate values and literal pieces; a null value becomes ''.

    Unlike ``concat`` (null if any part is null) and ``concat_ws`` (drops the
    null and its separator), the literal pieces always stay in place.
    """
    return F.concat(*[F.coalesce(_col(p), F.lit("")) for p in parts])
