"""Table schemas, readers and SQL over named tables."""

from routefabric.sources.sql import query_tables
from routefabric.sources.tables import (
    SCHEMAS,
    load_table,
    pick_columns,
    read_route_endpoints,
    read_table,
    table_path,
    write_csv,
)

__all__ = [
    "SCHEMAS",
    "load_table",
    "pick_columns",
    "query_tables",
    "read_route_endpoints",
    "read_table",
    "table_path",
    "write_csv",
]
