"""Sorting, top-k, paging and ties, without funnelling data through one task.

* Plain top-k and pages use ``orderBy().offset().limit()``, which Spark plans
  as ``TakeOrderedAndProject``: each task keeps only its best ``n + k`` rows.
  For a page further down, the table is sorted into ranges once, and only the
  ranges that hold the page are read.
* Ties ("rank <= k") first find the boundary value from such a top-k, then
  keep rows by a filter on it, so a huge tie group is never gathered into one
  window partition.  Ranks are computed on the at most ``k`` distinct values
  above the boundary.
* Whole-table positions (``number_rows``) use a range-partitioned sort that
  is checkpointed, then per-partition counts turned into offsets: the
  distributed form of numbering rows, with no global window.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import fresh_dir, work_root

#: The most rows, skipped ones included, that one task gathers for a page.
GATHERED = 100_000


@dataclass(frozen=True)
class SortKey:
    """A column to sort by, its direction and the place of its nulls, which equal each other."""

    column: str
    descending: bool = False
    nulls_first: bool = False

    @property
    def order(self) -> Column:
        c = F.col(self.column)
        if self.descending:
            return c.desc_nulls_first() if self.nulls_first else c.desc_nulls_last()
        return c.asc_nulls_first() if self.nulls_first else c.asc_nulls_last()

    def after(self, bound: Column) -> Column:
        """Whether the column's value comes strictly after ``bound``."""
        c = F.col(self.column)
        beyond = c < bound if self.descending else c > bound
        by_null = bound.isNull() & c.isNotNull() if self.nulls_first else c.isNull() & bound.isNotNull()
        return F.coalesce(beyond, F.lit(False)) | by_null


def _after(keys: list[SortKey], bound: Column) -> Column:
    """Whether a row comes strictly after the row ``bound``, a struct of its sort columns."""
    out = F.lit(False)
    for key in reversed(keys):
        out = key.after(bound[key.column]) | (F.col(key.column).eqNullSafe(bound[key.column]) & out)
    return out


def rows_between(df: DataFrame, order: list[Column], skip: int, take: int) -> DataFrame:
    """The ``take`` rows after the first ``skip`` in ``order``, which must be total."""
    if skip + take <= GATHERED:
        return df.orderBy(*order).offset(skip).limit(take)
    path = fresh_dir(df.sparkSession, "sorted")
    df.orderBy(*order).withColumn("_range", F.spark_partition_id()).write.partitionBy("_range").parquet(path)
    ranges = df.sparkSession.read.parquet(path)
    holding, before, start = [], 0, 0
    for number, size in sorted(map(tuple, ranges.groupBy("_range").count().collect())):  # one row per range
        if before + size > skip and before < skip + take:
            start = start if holding else before
            holding.append(number)
        before += size
    return ranges.where(F.col("_range").isin(holding)).drop("_range").orderBy(*order).offset(skip - start).limit(take)


def _small_positions(df: DataFrame, order: list[Column], name: str, start: int = 1) -> DataFrame:
    """Number an already bounded result (at most a page) by ``order``."""
    w = Window.orderBy(*order)
    return df.withColumn(name, (F.row_number().over(w) + F.lit(start - 1)).cast("bigint"))


def top_k(df: DataFrame, order: list[Column], k: int, position: str | None = "position") -> DataFrame:
    """First ``k`` rows in ``order``; with a ``position`` column 1..k if named."""
    top = df.orderBy(*order).limit(k)
    return _small_positions(top, order, position) if position else top


def offset_fetch(df: DataFrame, order: list[Column], skip: int, k: int, position: str | None = "position") -> DataFrame:
    """Rows ``skip+1 .. skip+k`` in ``order``; ``position`` is the place in the full order."""
    page = rows_between(df, order, skip, k)
    return _small_positions(page, order, position, start=skip + 1) if position else page


def rank_at_most(df: DataFrame, value: str, k: int, descending: bool = True, rank: str | None = "rank") -> DataFrame:
    """Rows whose rank by ``value`` is at most ``k``; ties at the boundary all kept.

    ``rank`` is one plus the number of rows with a strictly better value.
    Null values are not ranked.  The k-th best value is the boundary: every
    row at or better than it has rank <= k, every row worse has rank > k.
    """
    v = F.col(value)
    ranked = df.where(v.isNotNull())
    best_first = v.desc() if descending else v.asc()
    boundary = ranked.orderBy(best_first).limit(k).agg(F.min(value) if descending else F.max(value)).scalar()
    kept = ranked.where(v >= boundary if descending else v <= boundary)
    if not rank:
        return kept
    # At most k distinct values are kept; rank them and attach.
    counts = kept.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy(best_first).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select(value, (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("bigint").alias(rank))
    return kept.join(ranks, value)


def skip_take_with_ties(df: DataFrame, value: str, tiebreak: str, skip: int, take: int, descending: bool = True) -> DataFrame:
    """``OFFSET skip FETCH take WITH TIES`` ranked on ``value``.

    Rows are ordered by ``value`` (then ``tiebreak`` ascending, used only to
    choose which rows are skipped).  The first ``skip`` rows are dropped; of
    the rest, every row whose rank is at most ``skip + take`` stays, so ties
    of the last taken row are kept.  Both columns may be of any type that
    sorts; rows without a value are not ranked.
    """
    v, t = F.col(value), F.col(tiebreak)
    kept = rank_at_most(df, value, skip + take, descending, rank=None)
    if skip <= 0:
        return kept
    skipped = df.where(v.isNotNull()).orderBy(v.desc() if descending else v.asc(), t.asc()).limit(skip)
    last = skipped.orderBy(v.asc() if descending else v.desc(), t.desc()).limit(1).select(F.struct(v.alias("v"), t.alias("t"))).scalar()
    worse = v < last["v"] if descending else v > last["v"]
    later = (t > last["t"]) | (last["t"].isNull() & t.isNotNull())
    return kept.where(worse | ((v == last["v"]) & later))


def page_with_ties(df: DataFrame, keys: list[SortKey], tiebreak: str, skip: int, take: int) -> DataFrame:
    """Skip ``skip`` rows, take ``take`` more and all that tie with the last of them by ``keys``.

    Among tied rows those with the lowest ``tiebreak``, a unique column, are
    skipped first.  Two rows are looked up, the last one skipped and the last one
    taken; the page is what lies between them, by a filter, however many tie.
    """
    total = [*keys, SortKey(tiebreak)]

    def row_at(position: int) -> Column:
        """The sort columns of a row; null if the table ends before it."""
        row = rows_between(df, [k.order for k in total], position - 1, 1)
        return row.select(F.struct(*[k.column for k in total])).scalar()

    last = row_at(skip + take)
    page = df.where(last.isNull() | ~_after(keys, last))
    if skip:
        skipped = row_at(skip)
        page = page.where(skipped.isNotNull() & _after(total, skipped))
    return page


def running_total(df: DataFrame, order: list[Column], amount: str, name: str) -> DataFrame:
    """``df`` with the sum of ``amount`` over all rows up to each one in ``order``, which must be total.

    The table is sorted into ranges and checkpointed; each range adds up its own
    rows and starts from the sum of those before it.  Only one row per range
    goes through a window over the whole table.
    """
    work_root(df.sparkSession)
    placed = df.orderBy(*order).checkpoint().select("*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid"))
    sums = placed.groupBy("_pid").agg(F.sum(amount).alias("_sum"))
    earlier = F.sum("_sum").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))
    starts = sums.select("_pid", F.coalesce(earlier, F.lit(0)).alias("_start"))
    within = F.sum(amount).over(Window.partitionBy("_pid").orderBy("_mid").rowsBetween(Window.unboundedPreceding, 0))
    return placed.withColumn("_within", within).join(F.broadcast(starts), "_pid").select(*df.columns, (F.col("_start") + F.col("_within")).alias(name))


def number_rows(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """All rows of ``df`` with a 1-based ``name`` column following ``order``.

    ``order`` must be total (end with a unique key) for positions to be
    reproducible.  The sorted data is checkpointed to the shared checkpoint
    folder, so the counting pass and the numbering pass see the same
    partitions; each partition then adds the row counts of the partitions
    before it.  Only one row per partition goes through a window.
    """
    work_root(df.sparkSession)
    sorted_df = df.orderBy(*order).checkpoint(eager=True)
    tagged = sorted_df.select("*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid"))
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_pid",
        F.coalesce(F.sum("_size").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
    )
    within = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    numbered = tagged.join(F.broadcast(offsets), "_pid")
    return numbered.select(*df.columns, (F.col("_offset") + within + 1).cast("bigint").alias(name))
