"""Structured Streaming versions of the snapshot and counter jobs."""

from tessera.streaming.snapshots import (
    latest_counters,
    latest_sales_snapshot,
    maintain_department_counters,
    maintain_sales_snapshot,
)

__all__ = ["latest_counters", "latest_sales_snapshot", "maintain_department_counters", "maintain_sales_snapshot"]
