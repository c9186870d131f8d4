"""Source schemas, readers, type coercion and sinks."""

from ledgerkit.sources.conform import (
    MONEY, TOTAL, conform_schema, date_from_number_key, date_from_text_key, date_to_text_key, text_to_long,
    to_money, whole_to_long,
)
from ledgerkit.sources.readers import read_stored_ledger, read_table, scan_jdbc, table_path
from ledgerkit.sources.schemas import DIMENSION_KEYS, SOURCE_DDL, source_schema
from ledgerkit.sources.sinks import refresh_snapshot, replace_table, stored_copy, table_location

__all__ = [
    "MONEY", "TOTAL", "DIMENSION_KEYS", "SOURCE_DDL", "conform_schema", "date_from_number_key",
    "date_from_text_key", "date_to_text_key", "read_stored_ledger", "read_table", "refresh_snapshot",
    "replace_table", "scan_jdbc", "source_schema", "stored_copy", "table_location", "table_path", "text_to_long", "to_money",
    "whole_to_long",
]
