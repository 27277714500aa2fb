"""Mix sources to target weights by repeating documents a Poisson number of times.

Each source has a mean repetition rate that brings it to its target share.  A
document's count is the Poisson quantile of a uniform number hashed from the
seed and its id, so it needs no state, no order and no second pass, and a
rerun gives the same mixture.  The copies are then dealt out and ordered by a
second hash, which shuffles the corpus globally.

Everything is column expressions; no row leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.joins import bounded_broadcast

# A rate above this is split into equal parts whose counts add up, which keeps
# the probabilities away from underflow and the table short.
PART_RATE = 16.0
TABLE_LENGTH = 90     # beyond it lies less than 2^-53 at PART_RATE


def _uniform(*columns: Column) -> Column:
    """A number in [0, 1) hashed from the columns."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(2 ** 53))


def cumulative_poisson(rate: Column) -> Column:
    """P(X <= 0), P(X <= 1) ... of a Poisson variable as an array."""
    start = F.struct(F.exp(-rate).alias("term"), F.array(F.exp(-rate)).alias("sums"))

    def step(state: Column, k: Column) -> Column:
        term = state["term"] * rate / k
        return F.struct(term.alias("term"),
                        F.array_append(state["sums"], F.element_at(state["sums"], -1) + term).alias("sums"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(TABLE_LENGTH)), start, step, lambda state: state["sums"])


def poisson_count(sums: Column, parts: Column, *seed: Column) -> Column:
    """The sum of ``parts`` Poisson quantiles of uniforms hashed from ``seed``."""
    def one(total: Column, part: Column) -> Column:
        u = _uniform(*seed, part)
        return total + F.size(F.filter(sums, lambda p: p <= u))

    return F.aggregate(F.sequence(F.lit(1), parts), F.lit(0), one)


def tempered_weights(docs: DataFrame, source_col: str = "source", power: float = 0.5) -> DataFrame:
    """``source, weight``: row counts raised to ``power``, which lifts small
    sources and holds back large ones."""
    return (docs.groupBy(F.col(source_col).alias("source"))
                .agg(F.pow(F.count(F.lit(1)).cast("double"), F.lit(power)).alias("weight")))


def repetition_rates(docs: DataFrame, weights: DataFrame, source_col: str = "source",
                     size_factor: float = 1.0) -> DataFrame:
    """``source, rate``: mean copies per document that bring each source to its
    weight's share of ``size_factor`` times the corpus."""
    counts = docs.groupBy(F.col(source_col).alias("source")).agg(F.count(F.lit(1)).alias("n"))
    both = counts.join(weights.withColumnRenamed("source", "named"), F.col("source").eqNullSafe(F.col("named")))
    totals = both.agg(F.sum("n").alias("all_rows"), F.sum("weight").alias("all_weight"))
    return both.crossJoin(F.broadcast(totals)).select(
        "source", (F.col("weight") / F.col("all_weight") * size_factor * F.col("all_rows") / F.col("n")).alias("rate"))


def mix_sources(docs: DataFrame, weights: DataFrame, id_col: str = "doc_id", source_col: str = "source",
                seed: int = 1, size_factor: float = 1.0) -> DataFrame:
    """Repeat or leave out documents so that sources take their target shares.

    ``weights`` has ``source, weight``; a source without a weight or with weight
    0 is left out, and an absent source is a source of its own.  Returns a
    struct column ``document`` with the input's columns, ``copy`` from 1 to
    ``copies``, and the source's ``rate``, in globally shuffled order.  Rows
    with equal ids get equal counts; rows without an id share one draw.
    """
    rates = (repetition_rates(docs, weights, source_col, size_factor).where("rate > 0")
             .withColumn("parts", F.ceil(F.col("rate") / PART_RATE).cast("int"))
             .withColumn("sums", cumulative_poisson(F.col("rate") / F.col("parts"))))
    key = F.col("document")[source_col]
    counted = (docs.select(F.struct("*").alias("document"))
                   .join(bounded_broadcast(rates, 100_000), key.eqNullSafe(F.col("source")))
                   .select("document", "rate", poisson_count(F.col("sums"), F.col("parts"), F.lit(seed),
                                                             F.col("document")[id_col]).alias("copies")))
    place = F.xxhash64(F.lit(~seed), F.col("document")[id_col], F.col("copy"))
    return (counted.where("copies > 0")
                   .select("document", "rate", "copies", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
                   .withColumn("place", place).repartition("place").sortWithinPartitions("place")
                   .select("document", "copy", "copies", "rate"))
