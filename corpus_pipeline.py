"""A corpus prepared for training, stage by stage.

``STAGES`` lists the stages in order.  Each takes the session, the documents
that the stage before it left, and the folder of the source tables.  ``run``
applies them all and stores every stage's result, so a stage starts from
written rows and a lost executor repeats no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import label_sharding, poisson_mix, sketch_dedup, suffix_repeats, template_leaks
from tidemark.llm.tables import read_table
from tidemark.operators.joins import bounded_broadcast
from tidemark.session import new_output_dir


ROW = "_corpus_pipeline_row"


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents with a number for every row.  They are stored, because the
    numbers would differ between two readings of the same files."""
    path = new_output_dir(docs.sparkSession, "corpus_rows")
    docs.withColumn(ROW, F.monotonically_increasing_id()).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def _without(rows: DataFrame, numbers: DataFrame) -> DataFrame:
    """The documents whose row number is not among ``numbers``."""
    return rows.join(bounded_broadcast(numbers.distinct().checkpoint()), ROW, "left_anti").drop(ROW)


def drop_repetitive(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the repetition rule rejects."""
    profile = suffix_repeats.repetition_profile(docs, with_rows=True)
    return suffix_repeats.judge_repetition(profile).where("kept").select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest id."""
    rows = _numbered(docs)
    groups = sketch_dedup.near_duplicate_groups(rows, id_col=ROW).select(F.col("doc_id").alias(ROW), "component_id")
    members = groups.join(rows.select(ROW, "doc_id"), ROW).checkpoint()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("absent"), "doc_id", ROW))[ROW]
    several = (members.groupBy("component_id").agg(F.count(F.lit(1)).alias("n"), first.alias("first"))
                      .where("n > 1").select("component_id", "first"))
    return _without(rows, members.join(bounded_broadcast(several.checkpoint()), "component_id")
                                 .where(F.col(ROW) != F.col("first")).select(ROW))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold a benchmark item."""
    rows = _numbered(docs)
    leaks = template_leaks.find_leaks(rows, read_table(spark, sf_dir, "benchmark"), id_col=ROW)
    return _without(rows, leaks.select(F.col("doc_id").alias(ROW)))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that sources weigh the root of their size."""
    return poisson_mix.mix_sources(docs, poisson_mix.tempered_weights(docs)).select("document.*")


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each row's shard and slot."""
    rows = _numbered(docs)
    placed = label_sharding.shard_documents(rows, id_col=ROW).select(F.col("doc_id").alias(ROW), "shard", "slot")
    return rows.drop("shard", "slot").join(placed, ROW).drop(ROW)


STAGES = [
    ("quality rules", drop_repetitive),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mixture", mix_to_weights),
    ("shards", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_output_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
