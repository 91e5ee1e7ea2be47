"""Table schemas and readers."""

from encore.sources.tables import (
    CLEAN_ORDER_COLUMNS,
    ORDER_COLUMNS,
    SCHEMAS,
    read_table,
    read_tables,
)

__all__ = ["CLEAN_ORDER_COLUMNS", "ORDER_COLUMNS", "SCHEMAS", "read_table", "read_tables"]
