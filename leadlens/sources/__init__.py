"""Sources and sinks: raw table reads, listing, CSV and JDBC ingest, versioned writes."""

from leadlens.sources.schemas import CRM_TABLES, LEAD_COLUMNS, LEAD_SCHEMA, RAW_SCHEMAS, REQUIRED_COLUMNS
from leadlens.sources.tables import (
    MissingColumnsError,
    UnknownTableError,
    check_columns,
    conform,
    list_tables,
    read_raw,
    read_table_as_stored,
    table_path,
    validate_table_name,
)

__all__ = [
    "CRM_TABLES",
    "LEAD_COLUMNS",
    "LEAD_SCHEMA",
    "MissingColumnsError",
    "RAW_SCHEMAS",
    "REQUIRED_COLUMNS",
    "UnknownTableError",
    "check_columns",
    "conform",
    "list_tables",
    "read_raw",
    "read_table_as_stored",
    "table_path",
    "validate_table_name",
]
