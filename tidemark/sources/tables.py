"""Declared schemas of the three raw feeds and validated readers.

Each feed is read with the storage's own schema, then checked against the
declared one: a required column that is missing, or whose type cannot be
widened losslessly to the declared type, fails the read with an error naming
it.  Extra columns (such as ``ingested_at``) pass through unchanged.  Nothing is
filtered, trimmed or deduplicated here, so the scan stays a plain Parquet scan
that later filters and projections push down into.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("signup_date", T.StringType()),
])

ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("order_date", T.StringType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("currency", T.StringType()),
    T.StructField("status", T.StringType()),
])

RATES = T.StructType([
    T.StructField("currency", T.StringType()),
    T.StructField("rate_to_usd", T.DoubleType()),
    T.StructField("date", T.StringType()),
])

# Stored types that widen to a declared type without loss.
_WIDENS_TO = {
    T.LongType(): (T.ByteType(), T.ShortType(), T.IntegerType()),
    T.DoubleType(): (T.FloatType(), T.ByteType(), T.ShortType(), T.IntegerType()),
}


class SchemaError(ValueError):
    """A required column is missing or has an incompatible type."""


def table_path(source_dir: str, name: str) -> str:
    """Location of table ``name`` stored as Parquet under ``source_dir``."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def validate_schema(df: DataFrame, schema: T.StructType, table: str) -> DataFrame:
    """Check ``df`` against ``schema``; widen compatible types, keep extras.

    Column order follows the declared schema, then the extra columns in their
    stored order.
    """
    stored = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in stored]
    if missing:
        raise SchemaError(f"{table}: missing required column(s) {', '.join(missing)}")
    projection = []
    for field in schema.fields:
        have = stored[field.name]
        if have == field.dataType:
            projection.append(F.col(field.name))
        elif have in _WIDENS_TO.get(field.dataType, ()):
            projection.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            raise SchemaError(
                f"{table}: column {field.name} has type {have.simpleString()}, "
                f"expected {field.dataType.simpleString()}")
    declared = {f.name for f in schema.fields}
    projection += [F.col(name) for name in df.columns if name not in declared]
    return df.select(*projection)


def read_table(spark: SparkSession, path: str, schema: T.StructType, table: str,
               fmt: str = "parquet") -> DataFrame:
    """Read a stored table and validate it against ``schema``."""
    return validate_schema(spark.read.format(fmt).load(path), schema, table)


def read_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw customer record as stored."""
    return read_table(spark, table_path(source_dir, "raw_customers"), CUSTOMERS, "raw_customers")


def read_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw order record as stored."""
    return read_table(spark, table_path(source_dir, "raw_orders"), ORDERS, "raw_orders")


def read_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every daily exchange rate as stored."""
    return read_table(spark, table_path(source_dir, "exchange_rates"), RATES, "exchange_rates")


# Reference SQL (DuckDB): a scan returns every stored row as stored.
SCAN_CUSTOMERS_SQL = "SELECT * FROM raw_customers"
SCAN_ORDERS_SQL = "SELECT * FROM raw_orders"
SCAN_EXCHANGE_RATES_SQL = "SELECT * FROM exchange_rates"
