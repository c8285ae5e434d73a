"""Table readers, folder sources and sinks."""

from decimal_analytics.sources.tables import SCHEMAS, read_table, stream_table, table_path

__all__ = ["SCHEMAS", "read_table", "stream_table", "table_path"]
