"""License notices in documents, found by votes along diagonals.

Every pair of neighbouring words is hashed, in documents and in templates, and
joined.  A match of document word d with template word t votes for the diagonal
d - t, the place where the template would start.  A notice that was edited
splits its votes over neighbouring diagonals, which are merged again.  A span
counts when its matches, compared word by word, cover enough of the template.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.joins import bounded_broadcast

WORD_BREAK = r"[\x00-/:-`{-\x7F]+"

# Phrases that name a license, each with its label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Opening words of common notices, each with its label.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "you can redistribute it and or modify it under the terms of the gnu lesser general public license": "lgpl",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "licensed under cc by nd 4 0": "cc-by-nd",
    "licensed under cc by 4 0": "cc-by",
}


def _words(text: Column) -> Column:
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.filter(F.split(lower, WORD_BREAK), lambda word: word != "")


def _pairs(words: Column) -> Column:
    """Each word with its follower, hashed together."""
    return F.zip_with(words, F.slice(words, F.lit(2), F.size(words)),
                      lambda a, b: F.struct(F.xxhash64(a, b).alias("hash"), a.alias("word"), b.alias("next")))


def template_table(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """One row per word pair of every template."""
    rows = [(text, label, exact) for texts, exact in ((phrases, True), (notices, False))
            for text, label in texts.items()]
    listed = (spark.createDataFrame(rows, "template string, label string, is_phrase boolean")
                   .withColumn("words", _words(F.col("template"))))
    return (listed.select("template", "label", "is_phrase", (F.size("words") - 1).alias("n_pairs"),
                          F.posexplode(_pairs(F.col("words"))).alias("template_at", "pair"))
                  .where("pair.next is not null")
                  .select("template", "label", "is_phrase", "n_pairs", "template_at", F.col("pair.hash").alias("hash"),
                          F.col("pair.word").alias("template_word"), F.col("pair.next").alias("template_next")))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  phrases: dict[str, str] | None = None, notices: dict[str, str] | None = None,
                  least_cover: float = 0.85, slack: int = 2) -> DataFrame:
    """Find license phrases and notices in every text.

    Returns one row per input row: ``doc_id, n_words, places`` with an array of
    ``(start, label, is_phrase, cover)``.  Phrases must match completely; of a
    notice, ``least_cover`` of its word pairs must be found on diagonals at most
    ``slack`` words apart.  An absent text has no words and no places.
    """
    templates = template_table(docs.sparkSession, PHRASES if phrases is None else phrases,
                               NOTICES if notices is None else notices)
    words = docs.select(F.monotonically_increasing_id().alias("row_id"), F.col(id_col).alias("doc_id"),
                        _words(F.col(text_col)).alias("words"))
    # One more element than pairs, so that every document leaves a row that carries its word count.
    pairs = words.select("row_id", "doc_id", F.size("words").cast("long").alias("n_words"),
                         F.posexplode_outer(_pairs(F.col("words"))).alias("at", "pair"))
    same = ((F.col("pair.hash") == F.col("hash")) & (F.col("pair.word") == F.col("template_word"))
            & (F.col("pair.next") == F.col("template_next")))
    hits = (pairs.join(bounded_broadcast(templates), same, "left")
                 .where("template is not null or at is null or at = 0")
                 .select("row_id", "doc_id", "n_words", "template", "label", "is_phrase", "n_pairs", "template_at",
                         (F.col("at") - F.col("template_at")).alias("diagonal")))
    votes = (hits.groupBy("row_id", "doc_id", "n_words", "template", "label", "is_phrase", "n_pairs", "diagonal")
                 .agg(F.collect_set("template_at").alias("found")))
    ordered = Window.partitionBy("row_id", "template").orderBy("diagonal")
    apart = F.col("is_phrase") | (F.col("diagonal") - F.lag("diagonal").over(ordered) > slack)
    spans = (votes.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
                  .withColumn("span", F.sum("apart").over(ordered))
                  .groupBy("row_id", "doc_id", "n_words", "template", "label", "is_phrase", "n_pairs", "span")
                  .agg(F.min("diagonal").alias("start"),
                       F.size(F.array_distinct(F.flatten(F.collect_list("found")))).alias("n_found")))
    cover = F.col("n_found") / F.col("n_pairs")
    place = F.struct(F.greatest("start", F.lit(0)).cast("long").alias("start"), "label", "is_phrase", cover.alias("cover"))
    return (spans.groupBy("row_id")
                 .agg(F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
                      F.array_sort(F.collect_list(F.when(cover >= F.when(F.col("is_phrase"), 1.0).otherwise(least_cover),
                                                         place))).alias("places"))
                 .drop("row_id"))
