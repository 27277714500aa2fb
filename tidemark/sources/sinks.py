"""Table writers.

``replace_table`` replaces a Parquet table in place: after it returns, the
folder holds exactly the rows of the frame just written and nothing of an
earlier write.  Readers that need two tables to change together use the
versioned publishing in :func:`tidemark.plans.maintenance.publish_star_schema`
instead.

``merge_into`` is an upsert into a Parquet table partitioned by a hash bucket
of its key: a merge rewrites only the buckets its batch touches, so its cost
follows the batch and not the table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` to ``path`` as Parquet, replacing all earlier content.

    The write is a static overwrite even when the session's partition
    overwrite mode is dynamic, so partitions absent from ``df`` disappear too.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions of ``path`` that ``df`` has rows for."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by).parquet(path))


def empty_partitions(df: DataFrame, path: str, column: str, values: set) -> None:
    """Leave only a file without rows in the partitions of ``path`` named by
    ``values``.  Overwriting partitions does not touch those that have no new rows."""
    for value in values:
        df.drop(column).limit(0).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{column}={value}")


def read_back(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by this module."""
    return spark.read.parquet(path)


BUCKET = "_bucket"


def bucket_of(keys: list[str], buckets: int):
    """Bucket number of a row from its key columns."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a Parquet table; only a missing path means there is none."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


def _applied(path: str) -> str:
    return f"{path.rstrip('/')}/_applied"


def _was_applied(spark: SparkSession, path: str, staging_dir: str) -> bool:
    """True when the batch staged in ``staging_dir`` is already part of the table."""
    log = _applied(path)
    return table_exists(spark, log) and bool(spark.read.parquet(log).where(F.col("batch") == staging_dir).take(1))


def _log_applied(spark: SparkSession, path: str, staging_dir: str) -> None:
    (spark.createDataFrame([(staging_dir,)], "batch string").coalesce(1)
          .write.mode("append").parquet(_applied(path)))


def _write_layout(spark: SparkSession, path: str, keys: list[str], buckets: int) -> None:
    """Record how the table is bucketed, in a folder Spark's readers skip."""
    (spark.createDataFrame([(",".join(keys), buckets)], "keys string, buckets int")
          .write.mode("overwrite").parquet(f"{path.rstrip('/')}/_layout"))


def _check_layout(spark: SparkSession, path: str, keys: list[str], buckets: int) -> None:
    """Refuse a merge whose keys or bucket count differ from the table's:
    its rows would land in other buckets than the rows they replace."""
    try:
        row = spark.read.parquet(f"{path.rstrip('/')}/_layout").first()
    except AnalysisException:
        return
    if row is not None and (row["keys"] != ",".join(keys) or row["buckets"] != buckets):
        raise ValueError(f"{path} is bucketed by {row['keys']} into {row['buckets']} buckets, "
                         f"not by {','.join(keys)} into {buckets}")


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    try:
        spark.read.text(f"{path.rstrip('/')}/_SUCCESS").schema
        return True
    except AnalysisException:
        return False


def _touched(updates: DataFrame, keys: list[str], buckets: int) -> set[int]:
    """Buckets that ``updates`` has rows for: at most ``buckets`` small integers."""
    return {row[0] for row in updates.select(bucket_of(keys, buckets).alias(BUCKET)).distinct().collect()}


def stage_merge(spark: SparkSession, path: str, updates: DataFrame, keys: list[str],
                combine: Callable[[DataFrame | None, DataFrame], DataFrame],
                staging_dir: str, buckets: int = 64) -> None:
    """Write the merged rows of the buckets ``updates`` touches to ``staging_dir``."""
    touched = sorted(_touched(updates, keys, buckets))
    current = spark.read.parquet(path).where(F.col(BUCKET).isin(touched)).drop(BUCKET)
    merged = combine(current, updates).withColumn(BUCKET, bucket_of(keys, buckets))
    # Few files per bucket, yet several writers for a bucket that is too large for one.
    replace_table(merged.hint("rebalance", F.col(BUCKET)), staging_dir, [BUCKET])


def merge_into(spark: SparkSession, path: str, updates: DataFrame, keys: list[str],
               combine: Callable[[DataFrame | None, DataFrame], DataFrame],
               staging_dir: str, buckets: int = 64, removes: bool = False) -> None:
    """Merge ``updates`` into the key-bucketed Parquet table at ``path``.

    The table is partitioned by a hash bucket of ``keys``.  Only the buckets
    that ``updates`` touches are read, combined with the updates by
    ``combine(current_rows, update_rows)`` and rewritten; all other buckets
    stay as they are.  The combined rows are first written to
    ``staging_dir`` in shared storage, so the table is never read and
    overwritten by the same job.

    ``staging_dir`` should be fixed per batch (a stream uses its batch id).
    The table logs it once the batch is applied, and a repeated batch is skipped,
    also after later ones.  If a complete staged result is there but not logged -
    a previous attempt died while replacing the buckets - it is applied again as
    it stands instead of being recomputed from a table that may be half replaced.

    With ``removes``, ``combine`` may leave out rows of the table, even all rows
    of a bucket.
    """
    if not table_exists(spark, path):
        merged = combine(None, updates).withColumn(BUCKET, bucket_of(keys, buckets))
        if updates.limit(1).count():
            replace_table(merged.hint("rebalance", F.col(BUCKET)), path, [BUCKET])
        else:
            # A file without rows, so that the table can be read.
            merged.drop(BUCKET).limit(0).write.parquet(f"{path.rstrip('/')}/{BUCKET}=0")
        _write_layout(spark, path, keys, buckets)
        _log_applied(spark, path, staging_dir)
        return
    _check_layout(spark, path, keys, buckets)
    if _was_applied(spark, path, staging_dir):
        return
    if not is_complete(spark, staging_dir):
        if updates.limit(1).count() == 0:
            return
        stage_merge(spark, path, updates, keys, combine, staging_dir, buckets)
    if removes:
        stored = spark.read.parquet(path)
        staged = spark.read.schema(stored.schema).parquet(staging_dir)
        left = {row[0] for row in staged.select(BUCKET).distinct().collect()}
        overwrite_partitions(staged, path, [BUCKET])
        empty_partitions(stored, path, BUCKET, _touched(updates, keys, buckets) - left)
    else:
        overwrite_partitions(spark.read.parquet(staging_dir), path, [BUCKET])
    _log_applied(spark, path, staging_dir)


def read_bucketed(spark: SparkSession, path: str) -> DataFrame:
    """A key-bucketed table without its bucket column."""
    return spark.read.parquet(path).drop(BUCKET)
