"""Multiset comparison of Spark rows with DuckDB rows.

Decimals compare by value, doubles to 9 significant digits, structs as
tuples and lists element-wise, so two engines' type choices do not matter.
"""

from __future__ import annotations

import math
from collections import Counter
from decimal import Decimal

from pyspark.sql import Row


def norm(v):
    if isinstance(v, Row):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return v.normalize() if v != 0 else Decimal(0)
    if isinstance(v, int):
        return Decimal(v)
    return v


def spark_rows(df):
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def duck_rows(con, sql):
    return Counter(tuple(norm(x) for x in r) for r in con.execute(sql).fetchall())


def assert_same(df, con, sql, columns=None, nonempty=True):
    got, want = spark_rows(df), duck_rows(con, sql)
    if columns is not None:
        assert df.columns == columns, df.columns
    missing, extra = want - got, got - want
    assert not missing and not extra, f"missing {list(missing.items())[:3]} extra {list(extra.items())[:3]} ({sum(got.values())} vs {sum(want.values())} rows)"
    if nonempty:
        assert sum(got.values()) > 0, "empty result proves nothing"
