"""Readers and writers: explicit schemas, Parquet snapshots, JDBC and catalog tables."""

from .tables import SCHEMAS, plan_key_ranges, read_table, read_jdbc, read_snapshot
from .sinks import write_snapshot, publish_table, preview_table, write_text_records, write_new_snapshot, extend_table

__all__ = ["SCHEMAS", "read_table", "read_jdbc", "plan_key_ranges", "read_snapshot", "write_snapshot", "publish_table",
           "preview_table", "write_text_records", "write_new_snapshot", "extend_table"]
