"""Sources and sinks: checked table scans, delimited text, partitioned tables."""

from pulsekit.sources.tables import SchemaMismatch, check_schema, load_table, table

__all__ = ["SchemaMismatch", "check_schema", "load_table", "table"]
