"""The operators applied to a folder of corpus tables.

Every function takes a session and a folder and reads whole tables.  The
results hold counts, places and digests, so that a run can be compared with
another without moving texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (hyper_langid, label_sharding, license_scan, poisson_mix, secret_scan, sequence_packing,
                          sketch_dedup, source_divergence, suffix_repeats, template_leaks, token_store, toxicity)
from tidemark.llm.tables import id_remainder, read_table
from tidemark.session import new_output_dir


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, one row for each item found."""
    return template_leaks.find_leaks(read_table(spark, source_dir, "documents"),
                                     read_table(spark, source_dir, "benchmark"))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in 16 shards whose row counts differ by one at most."""
    placed = label_sharding.shard_documents(read_table(spark, source_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
                         F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def source_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """The corpus with sources weighted by the root of their size, shuffled."""
    docs = read_table(spark, source_dir, "documents")
    mixed = poisson_mix.mix_sources(docs, poisson_mix.tempered_weights(docs))
    return mixed.select("document.*", "copy", "copies", "rate")


def repetition_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repetition counts of every document and whether it is kept."""
    return suffix_repeats.judge_repetition(suffix_repeats.repetition_profile(
        read_table(spark, source_dir, "documents"))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "long_repeat_words", "longest_repeat")


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's group of near-duplicates over four-word shingles."""
    groups = sketch_dedup.near_duplicate_groups(read_table(spark, source_dir, "documents"), shingle_words=4)
    return groups.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def license_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    found = license_scan.scan_licenses(read_table(spark, source_dir, "documents"))
    phrases = F.filter("places", lambda place: place["is_phrase"])
    return (found.withColumn("phrases", phrases).select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"), F.array_max("phrases.start").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("phrases.label")), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct("places.label")), ",").alias("labels"),
        F.coalesce(F.array_max("places.cover"), F.lit(0.0)).alias("score")))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document; labels of the held-out fifth are not read."""
    labels = read_table(spark, source_dir, "labels").where(id_remainder("doc_id", 5) != 0)
    scored = toxicity.score_toxicity(read_table(spark, source_dir, "documents"), labels)
    return scored.select("doc_id", (id_remainder("doc_id", 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, learned without the held-out third."""
    docs = read_table(spark, source_dir, "documents")
    prototypes = hyper_langid.learn_prototypes(docs.where(id_remainder("doc_id", 3) != 1))
    return (hyper_langid.identify_languages(docs, prototypes)
            .select("doc_id", (id_remainder("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score"))


def _tokenizer() -> str:
    """Definition of the byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents as token ids and report what the files hold."""
    folder = new_output_dir(spark, "token_files")
    token_store.write_token_store(read_table(spark, source_dir, "documents"), folder, _tokenizer(), end_id=2)
    return token_store.read_token_store(spark, folder)


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place of every document, or piece of a long one, in sequences of 2,048 tokens."""
    packed = sequence_packing.pack_documents(read_table(spark, source_dir, "documents"), _tokenizer(), end_id=0)
    return packed.select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32",
                         "sequence_id", "offset")


def source_divergences(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far the sources of each language differ in vocabulary, and by which terms."""
    return source_divergence.source_divergence(read_table(spark, source_dir, "documents"))


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in every document, in plain sight and under encoding."""
    found = secret_scan.scan_secrets(read_table(spark, source_dir, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("plain_spans", 256).alias("base_sha256"), "spans")
