"""Benchmark items hidden in a corpus, also with changed numbers and names.

Texts are reduced to templates: numbers, names and units become typed
placeholders, so "Ann buys 3 kg" and "Bob buys 7 kg" read the same.  Windows of
template words are joined by hash.  Windows on one offset between item and
document belong to one occurrence, whose placeholders should be filled
consistently: each value of the item stands for one value in the document.  A
name that doesn't rules the occurrence out.  Equal numbers may be so by chance;
where they part, only their own places don't count.

Everything is column expressions; no row leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.joins import bounded_broadcast
from tidemark.session import shared_dir

BLANKS = r"[ \t-\r]+"

# Units of measure that may follow a number.
UNITS = ("mm cm m km in ft yd mi mg g kg t oz lb lbs ml cl l s sec min h hr hrs day days week weeks month months "
         "year years hour hours minute minutes second seconds percent dollars dollar euros euro cents cent "
         "meters metres miles inches feet pounds grams kilograms liters litres").split()

NUMBER, NAME, UNIT = "\u0001", "\u0002", "\u0003"


def _plain(text: Column) -> Column:
    return F.regexp_replace(F.lower(text), r"[\p{P}\p{S}]+", "")


def _words(plain: Column) -> Column:
    """The words that are left without punctuation."""
    return F.split(F.btrim(plain, F.lit(" \t\n\u000b\f\r")), BLANKS)


def _numbered(plain: Column) -> Column:
    units = f"{NUMBER}([ \t-\r]*)(?:{'|'.join(UNITS)}|[cf])(?!\\p{{L}})"
    return F.when(plain.rlike(r"\d"), F.regexp_replace(F.regexp_replace(plain, r"\d+", NUMBER), units,
                                                       f"{NUMBER}$1{UNIT}")).otherwise(plain)


def _templates(text: Column) -> tuple[Column, Column]:
    """The words of the text with placeholders, in lower case and without
    punctuation: with names replaced, and with names as they are.  Names can't
    be told in a copy without capitals or full stops; the second form finds it."""
    named = F.regexp_replace(text, r"\p{Lu}(?<=[^.!?:\n] .)\p{Ll}+", NAME)
    return _words(_numbered(_plain(named))), _words(_numbered(_plain(text)))


def _combined(hashes: Column, width: int) -> Column:
    """Hashes of 2 ``width`` words from those of ``width`` words."""
    return F.zip_with(hashes, F.slice(hashes, F.lit(width + 1), F.size(hashes)), lambda a, b: F.xxhash64(a, b))


def template_windows(texts: DataFrame, key: str, text: str, doublings: int, prefix: str) -> DataFrame:
    """One row per window of 2^``doublings`` words of either template: its ``hash``
    and, named with ``prefix``, the text's id and the window's first word."""
    forms = F.array_distinct(F.array(*_templates(F.coalesce(F.col(text), F.lit("")))))
    words = texts.select(F.col(key).alias(f"{prefix}id"), F.explode(forms).alias("hashes"))
    windows = words.select(f"{prefix}id", "hashes", F.greatest(F.size("hashes") - 2 ** doublings + 1, F.lit(0)).alias("n"))
    for step in range(doublings):
        windows = windows.select(f"{prefix}id", "n", _combined(F.col("hashes"), 2 ** step).alias("hashes"))
    # The outer form keeps Spark from computing the windows twice to filter out short texts; those have no hash.
    listed = F.posexplode_outer(F.slice("hashes", F.lit(1), F.col("n")))
    return windows.select(f"{prefix}id", listed.alias(f"{prefix}at", "hash"))


def _aligned(words: str, start: Column, length: Column) -> Column:
    """``length`` words from word ``start``, which may lie before the text."""
    return F.transform(F.sequence(F.lit(0), length - 1), lambda i: F.when(start + i >= 0, F.get(words, start + i)))


def _places(text: Column) -> Column:
    """Where the words that are left without punctuation stand among all words."""
    return F.filter(F.transform(F.split(text, BLANKS), lambda word, i: F.when(_plain(word) != "", i)),
                    lambda i: i.isNotNull())


def _short_leaks(docs: DataFrame, items: DataFrame, least: int) -> DataFrame | None:
    """Documents with all words of an item that has fewer than ``least``, if there are such items."""
    words = _words(_plain(F.col("text")))
    values = F.filter(F.arrays_zip("named", "words"), lambda w: w["named"].rlike(f"[{NUMBER}{NAME}{UNIT}]"))
    short = (items.select("item_id", words.alias("words"), _templates(F.col("text"))[0].alias("named"))
                  .where((F.size("words") < least) & (F.get("words", F.lit(0)) != ""))
                  .select("item_id", F.size("words").alias("length"), F.array_join("words", " ").alias("phrase"),
                          F.size(F.array_distinct(values["words"])).cast("long").alias("n_slots")))
    lengths = [row["length"] for row in short.select("length").distinct().collect()]
    if not lengths:
        return None

    def phrases(n: int) -> Column:
        return F.transform("words", lambda _, i: F.struct(
            i.alias("at"), F.array_join(F.slice("words", i + 1, n), " ").alias("phrase")))

    return (docs.select("doc_id", words.alias("words"), _places(F.col("text")).alias("places"))
                .select("doc_id", "places", F.explode(F.flatten(F.array(*map(phrases, lengths)))).alias("found"))
                .select("doc_id", F.get("places", F.col("found.at")).alias("start"), "found.phrase")
                .join(bounded_broadcast(short), "phrase")
                .groupBy("doc_id", "item_id")
                .agg(F.min("start").cast("long").alias("start_word"), F.lit(1.0).alias("cover"),
                     F.max("n_slots").alias("n_slots"), F.lit(False).alias("reworded")))


def find_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_id: str = "item_id", item_text: str = "text", doublings: int = 3,
               least_cover: float = 0.5) -> DataFrame:
    """Documents that hold a benchmark item, as it stands or re-parameterised.

    Returns ``doc_id, item_id, start_word, cover, n_slots, reworded``: where the
    best occurrence starts, the share of the item's template words that it
    matches, how many distinct placeholder values it holds and whether any of
    them was changed.  An item leaks when its occurrences with consistent
    placeholders share windows with it and one of them, or several shifted by
    edits, match at least ``least_cover`` of its words.  Items with fewer than
    2^``doublings`` words leak where all their words stand unchanged.  Absent
    texts never match.  Rows that share an id are reported once.
    """
    shared_dir(docs.sparkSession)
    wanted = template_windows(items, item_id, item_text, doublings, "item_")
    places = (template_windows(docs, id_col, text_col, doublings, "doc_").join(bounded_broadcast(wanted), "hash")
              .groupBy("doc_id", "item_id", (F.col("doc_at") - F.col("item_at")).alias("shift"))
              .agg(F.collect_set("item_at").alias("starts"))).checkpoint()

    def tokens(texts: DataFrame, key: str, text: str, prefix: str) -> DataFrame:
        source = F.coalesce(F.col(text), F.lit(""))
        named, numbered = _templates(source)
        return (texts.select(F.col(key).alias(f"{prefix}key"), named.alias("named"), numbered.alias("numbered"),
                             _words(_plain(source)).alias("word"), _places(source).alias(f"{prefix}places"))
                     .select(f"{prefix}key", f"{prefix}places",
                             F.arrays_zip("named", "numbered", "word").alias(f"{prefix}words")))

    ids = places.select(F.col("doc_id").alias("found")).distinct()
    holders = docs.join(bounded_broadcast(ids), F.col(id_col).eqNullSafe(F.col("found")), "left_semi")
    item_tokens = tokens(items, item_id, item_text, "item_")
    length = F.size("item_words")
    pairs = F.arrays_zip(
        _aligned("item_words", F.lit(0), length).alias("old"),
        _aligned("doc_words", F.col("shift"), length).alias("new"))

    def window(start: Column) -> Column:
        return F.sequence(start, start + (2 ** doublings - 1))

    covered = F.array_distinct(F.flatten(F.transform("starts", window)))
    same = F.filter(F.transform("covered", lambda i: F.get("pairs", i)),
                    lambda p: (p["old"]["named"] == p["new"]["named"]) | (p["old"]["numbered"] == p["new"]["numbered"]))
    values = F.array_distinct(F.transform(
        F.filter("same", lambda p: p["old"]["named"].rlike(f"[{NUMBER}{NAME}{UNIT}]")),
        lambda p: F.struct(p["old"]["word"].alias("old"), p["new"]["word"].alias("new"),
                           p["old"]["named"].contains(NAME).alias("is_name"))))
    clashes = F.filter("slots", lambda s: F.size(F.filter("slots", lambda t: t["old"] == s["old"])) > 1)
    verbatim = F.flatten(F.filter(F.transform("starts", window), lambda places: F.forall(
        places, lambda i: F.get("pairs", i)["old"]["word"] == F.get("pairs", i)["new"]["word"])))
    counted = F.filter("covered", lambda i: ~F.array_contains("clashes.old", F.get("pairs", i)["old"]["word"])
                       | F.array_contains("verbatim", i))
    leaks = (places.join(tokens(holders, id_col, text_col, "doc_"), F.col("doc_id").eqNullSafe(F.col("doc_key")))
                   .join(bounded_broadcast(item_tokens), F.col("item_id").eqNullSafe(F.col("item_key")))
                   .select("doc_id", "item_id", "shift", length.alias("length"), covered.alias("covered"),
                           F.coalesce(F.get("doc_places", F.greatest("shift", F.lit(0))), F.lit(0)).alias("start"),
                           "starts", pairs.alias("pairs"))
                   .withColumn("same", same)
                   .where(F.size("same") == F.size("covered"))
                   .withColumn("slots", values)
                   .withColumn("clashes", clashes)
                   .where(~F.exists("clashes", lambda s: s["is_name"]))
                   .withColumn("verbatim", verbatim)
                   .withColumn("covered", counted)
                   .groupBy("doc_id", "item_id")
                   .agg(F.max_by("start", F.size("covered")).alias("start"), F.max("length").alias("length"),
                        F.size(F.array_distinct(F.flatten(F.collect_list("covered")))).alias("n_covered"),
                        F.max(F.size("slots")).cast("long").alias("n_slots"),
                        F.max(F.exists("slots", lambda s: s["old"] != s["new"])).alias("reworded"))
                   .withColumn("cover", F.col("n_covered") / F.col("length"))
                   .where(F.col("cover") >= least_cover)
                   .select("doc_id", "item_id", F.col("start").cast("long").alias("start_word"),
                           "cover", "n_slots", "reworded"))

    def plain(texts: DataFrame, key: str, text: str, name: str) -> DataFrame:
        return texts.select(F.col(key).alias(name), F.coalesce(F.col(text), F.lit("")).alias("text"))

    short = _short_leaks(plain(docs, id_col, text_col, "doc_id"), plain(items, item_id, item_text, "item_id"),
                         2 ** doublings)
    return leaks if short is None else leaks.unionByName(short)
