"""Readers and writers for the raw feeds and the star schema."""

from tidemark.sources.tables import (
    CUSTOMERS, ORDERS, RATES, SchemaError, read_table, read_customers,
    read_orders, read_rates, table_path, validate_schema,
)
from tidemark.sources.sinks import replace_table, read_back

__all__ = [
    "CUSTOMERS", "ORDERS", "RATES", "SchemaError", "read_table", "read_customers",
    "read_orders", "read_rates", "table_path", "validate_schema", "replace_table",
    "read_back",
]
