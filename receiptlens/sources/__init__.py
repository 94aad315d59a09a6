"""Sources and sinks: export-line tables in, landed and typed tables out."""

from receiptlens.sources.exports import (
    BRAND_FIELDS,
    ENTITY_TABLES,
    RECEIPT_FIELDS,
    USER_FIELDS,
    export_file_health,
    is_document,
    land_raw,
    parse_documents,
    quarantine,
    read_export_lines,
)
from receiptlens.sources.sinks import replace_table
from receiptlens.sources.snapshots import Snapshots

__all__ = [
    "BRAND_FIELDS",
    "ENTITY_TABLES",
    "RECEIPT_FIELDS",
    "USER_FIELDS",
    "export_file_health",
    "is_document",
    "land_raw",
    "parse_documents",
    "quarantine",
    "read_export_lines",
    "replace_table",
    "Snapshots",
]
