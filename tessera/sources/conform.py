"""Fit raw rows to a declared schema and mark the rows that do not fit.

``conform`` is one projection: each column is cast to its declared type with
``try_cast`` (a failed cast becomes a rule failure instead of a job error
under ANSI mode), and required-value and declared-length rules are tested in
column order.  The first failing rule names the ``reject_reason``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.sources.specs import TableSpec


def conform_rules(df: DataFrame, spec: TableSpec) -> tuple[list[Column], list[tuple[str, Column]]]:
    """Typed columns and the ordered (reason, failed) rules for ``df``."""
    types = dict(df.dtypes)
    typed, rules = [], []
    for f in spec.schema.fields:
        raw = F.col(f.name)
        if types.get(f.name) == f.dataType.simpleString():
            value = raw
        else:
            value = raw.try_cast(f.dataType)
            rules.append((f"{f.name}_type", raw.isNotNull() & value.isNull()))
        typed.append(value.alias(f.name))
        if f.name in spec.required:
            rules.append((f"{f.name}_null", raw.isNull()))
        if f.name in spec.lengths:
            rules.append((f"{f.name}_length", F.coalesce(F.char_length(value) > spec.lengths[f.name], F.lit(False))))
    return typed, rules


def conform(df: DataFrame, spec: TableSpec, reason: str = "reject_reason") -> DataFrame:
    """``df`` in the declared schema plus ``reason`` (null when the row fits)."""
    typed, rules = conform_rules(df, spec)
    first = F.coalesce(*[F.when(failed, F.lit(name)) for name, failed in rules]) if rules else F.lit(None)
    return df.select(*typed, first.cast("string").alias(reason))
