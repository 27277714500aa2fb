"""How the vocabulary of each source differs from that of others in its language.

A group is a source within a language.  Every group gives each kept term a
share in billionths, with one added to each count so that no share is nothing.  The
divergence of a group's share p from a share q is (p - q)^2 / q in whole numbers.

Comparing all groups of a language over all terms is cut into cells with three
coordinates: a block of groups, another block of groups and a block of terms.
The shares of a block of groups are copied to every cell it takes part in.  A
cell sums the divergence of its pairs over its terms, and the sums of the cells
add up along the terms.  Terms that neither block has contribute the same for
every pair, so they are added at the end by their number.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.joins import bounded_broadcast
from tidemark.session import shared_dir

# UTF-8 bytes of terms: ASCII letters in lower case and all that is not ASCII; the rest is blank.
TERMS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
MOST_COUNTED = 500_000
GROUPS_PER_BLOCK = 32
TERMS_PER_BLOCK = 20_000
SHARES = 10 ** 9


def count_terms(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, n_docs`` of ``lang, source, text`` rows.

    Every group also has a row without a term, so that groups without any remain.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places: defaultdict[tuple, Counter] = defaultdict(Counter)
        docs_with: defaultdict[tuple, Counter] = defaultdict(Counter)

        def counted() -> Iterator[pa.RecordBatch]:
            for (lang, source), found in places.items():
                terms = [None, *(term.decode() for term in found)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(terms)), pa.array([source] * len(terms)), pa.array(terms, pa.string()),
                     pa.array([0, *found.values()], pa.int64()),
                     pa.array([0, *map(docs_with[lang, source].__getitem__, found)], pa.int64())],
                    ["lang", "source", "term", "n", "n_docs"])
            places.clear()
            docs_with.clear()

        held = 0
        for batch in batches:
            for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
                terms = text.encode().translate(TERMS).split()
                found = places[lang, source]
                held -= len(found)
                found.update(terms)
                held += len(found)
                docs_with[lang, source].update(set(terms))
                if held > MOST_COUNTED:
                    yield from counted()
                    held = 0
        yield from counted()

    return (docs.mapInArrow(count, "lang string, source string, term string, n long, n_docs long")
                .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs")))


def _share(count: Column, total: Column) -> Column:
    """The share of ``count`` in ``total`` in billionths, rounded down, plus one.  Exact for any long counts."""
    digits, rest = F.lit(0), count
    for _ in range(3):
        rest = rest * 1000
        digits, rest = digits * 1000 + F.call_function("div", rest, total), rest % total
    return digits + 1


def _excess(share: Column, other: Column) -> Column:
    return F.call_function("div", (share - other) * (share - other), other)


def partial_divergences(cell: pa.Table) -> pa.Table:
    """Sums over one cell's terms for all its ordered pairs of groups.

    A row without a term holds a group's share for terms that it lacks.
    """
    coded = cell.column("term").combine_chunks().dictionary_encode()
    terms, shares = coded.indices, cell.column("share").to_numpy()
    blocks, groups = cell.column("block").to_numpy(), cell.column("group").to_numpy()
    is_base = np.asarray(terms.is_null())
    base = dict(zip(groups[is_base].tolist(), shares[is_base].tolist()))
    names = np.array(sorted(base), np.int64)
    table = np.repeat(np.array([base[name] for name in names.tolist()], np.int64)[:, None], len(coded.dictionary), axis=1)
    table[np.searchsorted(names, groups[~is_base]), terms.drop_null().to_numpy()] = shares[~is_base]
    block_of = dict(zip(groups.tolist(), blocks.tolist()))
    side = np.array([block_of[name] for name in names.tolist()])
    within = len(set(side.tolist())) == 1 and cell.column("i")[0] == cell.column("j")[0]
    found = []
    for row, name in enumerate(names.tolist()):
        others = np.flatnonzero((side != side[row]) | within)
        others = others[others != row]
        gaps = table[row] - table[others]
        found.append((np.full(len(others), name), names[others], (gaps * gaps // table[others]).sum(axis=1)))
    group, other, value = (np.concatenate(column) for column in zip(*found))
    return pa.table({"lang": pa.array([cell.column("lang")[0].as_py()] * len(group), pa.string()), "group": group,
                     "other": other, "value": value, "n_terms": np.full(len(group), len(coded.dictionary))})


def compare_groups(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """``lang, source, item, value``: the divergence of every group from each other group of its language.

    ``groups`` has ``lang, source, base, n_kept``: the share of absent terms and
    the language's number of terms; ``shares`` has ``lang, source, term, share``.
    """
    numbered = (groups.withColumn("group", F.row_number().over(Window.partitionBy("lang").orderBy("source")).cast("long") - 1)
                      .withColumn("block", F.floor(F.col("group") / GROUPS_PER_BLOCK))
                      .withColumn("last_block", F.max("block").over(Window.partitionBy("lang")))
                      .withColumn("term_blocks", F.ceil(F.col("n_kept") / TERMS_PER_BLOCK))).checkpoint()
    key = ["lang", "source"]
    terms = (shares.join(bounded_broadcast(numbered.drop("base", "n_kept")), key)
                   .withColumn("k", F.pmod(F.xxhash64("term"), F.col("term_blocks"))))
    absent = (numbered.where("term_blocks > 0").withColumn("k", F.explode(F.sequence(F.lit(0), F.col("term_blocks") - 1)))
                      .select(*key, F.lit(None).cast("string").alias("term"), F.col("base").alias("share"), "group", "block",
                              "last_block", "term_blocks", F.col("k").cast("long").alias("k")))
    partners = F.explode(F.sequence(F.lit(0).cast("long"), F.col("last_block")))
    slices = (terms.select(absent.columns).unionByName(absent).withColumn("partner", partners)
                   .select("lang", F.least("block", "partner").alias("i"), F.greatest("block", "partner").alias("j"), "k",
                           "group", "block", "term", "share"))
    sums = (slices.groupBy("lang", "i", "j", "k")
                  .applyInArrow(partial_divergences, "lang string, group long, other long, value long, n_terms long")
                  .groupBy("lang", "group", "other").agg(F.sum("value").alias("value"), F.sum("n_terms").alias("n_terms")))
    others = numbered.select("lang", F.col("group").alias("other"), F.col("source").alias("item"), F.col("base").alias("other_base"))
    pairs = numbered.select(*key, "group", "base", "n_kept").join(others, "lang").where("group != other")
    missing = (F.col("n_kept") - F.coalesce("n_terms", F.lit(0))) * _excess(F.col("base"), F.col("other_base"))
    return (pairs.join(sums, ["lang", "group", "other"], "left")
                 .select(*key, "item", (F.coalesce("value", F.lit(0)) + F.coalesce(missing, F.lit(0))).alias("value")))


def source_divergence(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                      least_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """Compare the sources of each language, and name the terms that mark each source.

    Absent texts, languages and sources count as empty ones.  Terms are runs of
    letters and characters beyond ASCII, with A-Z lower-cased; a language keeps
    those in at least ``least_docs`` of its documents.  Returns ``lang, source,
    part, item, value, rank``.  Rows of part ``pair`` give the divergence of the
    source from each other source, over all kept terms.  Rows of part ``term``
    give the ``top_terms`` terms that the source uses more than its language does.
    Ranks follow the value, then the item.  A source without any term is compared
    as well; without kept terms in a language all its divergences are 0.
    """
    shared_dir(docs.sparkSession)
    text, lang, source = (F.coalesce(F.col(column), F.lit("")) for column in (text_col, lang_col, source_col))
    counts = count_terms(docs.select(lang.alias("lang"), source.alias("source"), text.alias("text")))
    everywhere = Window.partitionBy("lang", "term")
    kept = (counts.where("term is not null")
                  .withColumn("lang_docs", F.sum("n_docs").over(everywhere)).withColumn("lang_n", F.sum("n").over(everywhere))
                  .where(F.col("lang_docs") >= least_docs).select("lang", "source", "term", "n", "lang_n")).checkpoint()
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    in_lang = (kept.groupBy("lang", "term").agg(F.first("lang_n").alias("lang_n"))
                   .groupBy("lang").agg(F.count(F.lit(1)).alias("n_kept"), F.sum("lang_n").alias("lang_total")))
    names = docs.select(lang.alias("lang"), source.alias("source")).distinct()
    groups = (names.join(totals, ["lang", "source"], "left").join(in_lang, "lang", "left")
                   .select("lang", "source", F.coalesce("n_kept", F.lit(0)).alias("n_kept"), "lang_total",
                           (F.coalesce("total", F.lit(0)) + F.coalesce("n_kept", F.lit(0))).alias("total"))
                   .withColumn("base", F.when(F.col("n_kept") > 0, _share(F.lit(1), F.col("total"))))).checkpoint()
    shares = (kept.join(bounded_broadcast(groups), ["lang", "source"])
                  .select("lang", "source", "term", _share(F.col("n") + 1, F.col("total")).alias("share"),
                          _share(F.col("lang_n") + 1, F.col("lang_total") + F.col("n_kept")).alias("lang_share")))
    pairs = compare_groups(groups.select("lang", "source", "base", "n_kept"), shares.drop("lang_share"))
    marking = (shares.where("share > lang_share")
                     .select("lang", "source", F.col("term").alias("item"), _excess(F.col("share"), F.col("lang_share")).alias("value")))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    ranked = [rows.withColumn("rank", rank).withColumn("part", F.lit(part)) for part, rows in (("pair", pairs), ("term", marking))]
    return (ranked[0].unionByName(ranked[1].where(F.col("rank") <= top_terms))
                     .select("lang", "source", "part", "item", "value", "rank"))
