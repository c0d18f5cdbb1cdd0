"""Declared schemas, typed reads, conforming loads and sinks."""

from tessera.sources.conform import conform
from tessera.sources.loading import mark, publish_checked, read_published, read_quarantined, stage
from tessera.sources.readers import read_table, read_tables, stream_table, table_path
from tessera.sources.sinks import write_lines, write_parquet, write_snapshot
from tessera.sources.specs import SPECS, Check, ForeignKey, TableSpec

__all__ = [
    "SPECS", "Check", "ForeignKey", "TableSpec", "conform", "mark", "publish_checked", "read_published", "read_quarantined", "stage",
    "read_table", "read_tables", "stream_table", "table_path", "write_lines", "write_parquet",
    "write_snapshot",
]
