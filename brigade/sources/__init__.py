"""Reading raw tables with declared schemas, and writing tables safely."""

from brigade.sources.sinks import UnsafeWrite, publish_together, published_paths, write_table
from brigade.sources.tables import SchemaMismatch, read_table, read_tables, table_path

__all__ = [
    "SchemaMismatch",
    "UnsafeWrite",
    "publish_together",
    "published_paths",
    "read_table",
    "read_tables",
    "table_path",
    "write_table",
]
