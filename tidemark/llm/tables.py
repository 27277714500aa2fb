"""Readers of the corpus tables and small column helpers they share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The table ``name`` of the folder ``source_dir``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def id_remainder(column: str, modulus: int) -> Column:
    """crc32 of the id written as text, modulo ``modulus``: a fold that
    depends on nothing but the id."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % modulus


def text_bytes(column: str) -> Column:
    """The text as UTF-8 bytes, an absent one as none."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")
