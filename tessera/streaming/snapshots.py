"""Structured Streaming upkeep of the current-sales snapshot and department counters.

A file stream feeds ``foreachBatch``.  Batch ``n`` merges its rows into the
snapshot of batch ``n - 1`` with the same associative merge the batch jobs use,
and writes the next whole snapshot:

* Spark's checkpoint records which files each batch read, so a restarted query
  neither skips nor re-reads input;
* a batch that is run again after a failure reads the same snapshot and the same
  files, so it writes the same result once more.  Each attempt writes a folder of
  its own, and one row, written last, says which folder holds a batch's snapshot:
  half-written folders are never read and nothing is overwritten;
* the merges commute, so rows arriving late or out of order need no watermark.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.rules import apply_count_deltas, count_children
from tessera.operators.snapshots import base_state, change_state, current_sales, merge_states, resolve_states
from tessera.sources.readers import stream_table
from tessera.sources.sinks import write_parquet
from tessera.sources.specs import EMPLOYEE_FIELDS, SPECS


def write_batch(df: DataFrame, out: str, batch_id: int) -> DataFrame:
    """Write the snapshot of a batch, then record it; return its read."""
    folder = f"{batch_id}-{uuid.uuid4().hex[:12]}"
    snapshot = write_parquet(df, f"{out}/snapshots/{folder}")
    df.sparkSession.createDataFrame([(batch_id, folder)], "batch_id bigint, folder string").coalesce(1).write.mode("append").parquet(f"{out}/batches")
    return snapshot


def read_batch(spark: SparkSession, out: str, batch_id: int | None = None) -> DataFrame | None:
    """The snapshot of a batch, by default of the latest; None if there is none."""
    try:
        batches = spark.read.schema("batch_id bigint, folder string").parquet(f"{out}/batches")
    except AnalysisException:  # nothing written yet
        return None
    found = batches if batch_id is None else batches.where(F.col("batch_id") == batch_id)
    row = found.agg(F.max(F.struct("batch_id", "folder"))).first()[0]
    return row and spark.read.parquet(f"{out}/snapshots/{row.folder}")


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool):
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def sales_batch_handler(out: str):
    """``foreachBatch`` handler: the sales of a batch merged into the snapshot before it."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        rows, before = batch.select(*SPECS["ventas"].columns), read_batch(batch.sparkSession, out, batch_id - 1)
        write_batch(current_sales(rows if before is None else before.unionByName(rows)), out, batch_id)

    return handle


def maintain_sales_snapshot(spark: SparkSession, source: str, out: str, checkpoint: str, max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the stream that keeps the current-sales snapshot of ``source`` in ``out``.

    ``source`` is a folder that receives Parquet files of the sales feed.
    Returns the running ``StreamingQuery``; with ``available_now`` it stops by
    itself once the files present at start are processed.
    """
    return _run(stream_table(spark, source, "ventas", max_files_per_trigger), sales_batch_handler(out), checkpoint, available_now)


def latest_sales_snapshot(spark: SparkSession, out: str) -> DataFrame:
    """The current sales as of the last batch written under ``out``."""
    return _latest(spark, out)


def counter_batch_handler(employees: DataFrame, departments: DataFrame, out: str):
    """``foreachBatch`` handler keeping employee states and, from them, department counters.

    A change counts only while it is the latest of its employee, so a repeated or
    late one never counts twice.
    """
    seed = base_state(employees, "employee_id", EMPLOYEE_FIELDS)
    counted = departments.select("department_id", "department_name")

    def handle(batch: DataFrame, batch_id: int) -> None:
        before = read_batch(batch.sparkSession, f"{out}/states", batch_id - 1)
        changes = change_state(batch, "employee_id", EMPLOYEE_FIELDS, base_type=seed.schema["base"].dataType)
        states = write_batch(merge_states((seed if before is None else before).unionByName(changes), "employee_id"), f"{out}/states", batch_id)
        live = resolve_states(states, "employee_id", EMPLOYEE_FIELDS).where("live")
        counts = count_children(live, "department_id", "num_employees")
        write_batch(apply_count_deltas(counted, counts, None, "department_id", "num_employees"), f"{out}/counters", batch_id)

    return handle


def maintain_department_counters(spark: SparkSession, employees: DataFrame, departments: DataFrame, source: str, out: str, checkpoint: str,
                                 max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the stream that keeps department employee counters from the change feed.

    ``source`` receives Parquet files of the change feed (nested before and
    after images, declared schema).
    """
    return _run(stream_table(spark, source, "employee_changes", max_files_per_trigger), counter_batch_handler(employees, departments, out), checkpoint, available_now)


def latest_counters(spark: SparkSession, out: str) -> DataFrame:
    """The department counters as of the last batch written under ``out``."""
    return _latest(spark, f"{out}/counters")


def _latest(spark: SparkSession, out: str) -> DataFrame:
    snapshot = read_batch(spark, out)
    if snapshot is None:
        raise RuntimeError(f"nothing written under {out}")
    return snapshot
