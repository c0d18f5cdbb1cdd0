"""Current-state snapshots from feeds with repeats, corrections and changes.

Both operators are single hash-partitioned aggregations: the "latest version
per key" is ``max(struct(version, payload...))``.  Partial aggregation runs
before the shuffle, so a key that holds a large share of the rows is
collapsed map-side instead of landing whole in one task (which a
``row_number`` window over the key would do).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import person_key


def latest_per_key(df: DataFrame, key: str | list[str], version: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``.

    Rows sharing key and version must be identical (repeated deliveries), so
    the choice among them does not matter.  Column order is kept.
    """
    keys = [key] if isinstance(key, str) else list(key)
    payload = [c for c in df.columns if c not in keys and c != version]
    latest = df.groupBy(*keys).agg(F.max(F.struct(version, *payload)).alias("_v"))
    return latest.select(*keys, *[F.col("_v")[c].alias(c) for c in [version] + payload]).select(*df.columns)


def current_sales(ventas: DataFrame) -> DataFrame:
    """The sales feed merged to one current row per sale.

    The latest ``registrado`` of a ``venta_id`` is its current version; repeated
    deliveries collapse.  The buyer id is trimmed and upper-cased, the form in
    which it matches the buyer table.  The result depends only on the set of
    rows, so merging a snapshot with the feed again gives the same snapshot.
    """
    latest = latest_per_key(ventas, "venta_id", "registrado")
    return latest.withColumn("dni", person_key("dni")) if "dni" in ventas.columns else latest


def base_state(base: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """Extract rows in change-state form (no deciding change yet)."""
    return base.select(
        F.col(key),
        F.lit(True).alias("in_base"),
        F.lit(False).alias("inserted"),
        F.struct(
            F.lit(0).alias("has_change"), F.lit(None).cast("bigint").alias("change_id"),
            F.lit("B").alias("op"), *[F.col(f).alias(f) for f in fields],
        ).alias("state"),
        F.struct(*[F.col(f).alias(f) for f in fields]).alias("base"),
    )


def change_state(changes: DataFrame, key: str, fields: list[str], change_id: str = "change_id",
                 op: str = "op", image: str = "after", base_type=None) -> DataFrame:
    """Change-feed rows in change-state form: each change is a candidate state."""
    return changes.select(
        F.col(key),
        F.lit(False).alias("in_base"),
        (F.col(op) == "I").alias("inserted"),
        F.struct(
            F.lit(1).alias("has_change"), F.col(change_id).alias("change_id"),
            F.col(op).alias("op"), *[F.col(image)[f].alias(f) for f in fields],
        ).alias("state"),
        F.lit(None).cast(base_type).alias("base"),
    )


def merge_states(states: DataFrame, key: str) -> DataFrame:
    """Reduce change-state rows to one per key.

    The merge is associative and commutative: the deciding state is the
    maximum (highest change id, any change over the extract), and the flags
    are ORs.  Merging a merged state with more changes equals merging all the
    changes at once, which is what incremental upkeep relies on.
    """
    return states.groupBy(key).agg(
        F.bool_or("in_base").alias("in_base"),
        F.bool_or("inserted").alias("inserted"),
        F.max("state").alias("state"),
        F.max("base").alias("base"),
    )


def resolve_states(merged: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """Final rows of merged states: known keys only, with ``live`` and the fields."""
    known = merged.where(F.col("in_base") | F.col("inserted"))
    return known.select(
        F.col(key),
        (F.col("state.op") != "D").alias("live"),
        F.col("in_base"),
        *[F.col("state")[f].alias(f) for f in fields],
        *[F.col("base")[f].alias(f"base_{f}") for f in fields],
        F.col("state.change_id").alias("last_change_id"),
    )


def apply_change_feed(
    base: DataFrame,
    changes: DataFrame,
    key: str,
    fields: list[str],
    change_id: str = "change_id",
    op: str = "op",
    image: str = "after",
) -> DataFrame:
    """Apply a change feed (``I``/``U``/``D`` with an after-image) to a base extract.

    For each key the change with the highest ``change_id`` decides: ``I`` or
    ``U`` makes the row live with the image's ``fields``; ``D`` removes it.
    Keys without a change keep their base values.  Changes to a key that is
    neither in ``base`` nor inserted by some ``I`` change are ignored.
    Repeated change rows collapse; arrival order does not matter.

    Returns every known key with ``live``, ``in_base``, the ``fields`` of the
    final state, ``base_<field>`` for each field and ``last_change_id`` (null
    when unchanged).  Base and changes are unioned and reduced in one
    aggregation, so there is no join.
    """
    b = base_state(base, key, fields)
    c = change_state(changes, key, fields, change_id, op, image, b.schema["base"].dataType)
    return resolve_states(merge_states(b.unionByName(c), key), key, fields)
