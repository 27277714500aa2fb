"""Source divergence, spelling variants and sequence packing against plain versions.

All texts are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import sequence_packing, source_divergence, spelling_trie

ODD = [None, "", " \n\t ", "one", "é ß 日本  Ünder über", "x" * 5000]


def documents(spark, rng, n=300, extra=()):
    """Documents with an absent id, repeated rows, absent groups and a column that clashes with inner names."""
    words = [a + b + c for a in ("ba", "ke", "li") for b in ("dor", "fin", "gas", "é") for c in ("t", "ta", "s", "")]
    texts = [" ".join(rng.choice(words).title() if rng.random() < .1 else rng.choice(words) for _ in range(rng.randrange(40)))
             for _ in range(n)]
    rows = [(i, text, rng.choice(["en", "en", "de", None]), rng.choice(["a", "b", "c", "d", None]), i)
            for i, text in enumerate([*ODD, *extra, *texts])]
    rows += [rows[7], (None, "kedort kedort", "xx", "only", 1)]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n long").repartition(3)


# ----------------------------------------------------------------- divergence

def divergence_by_hand(rows, least_docs, top):
    counts, docs_with = {}, {}
    for _, text, lang, source, _ in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t)
                 for t in re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts.setdefault(lang or "", {}).setdefault(source or "", Counter()).update(terms)
        docs_with.setdefault(lang or "", Counter()).update(set(terms))
    result = []
    for lang, groups in counts.items():
        kept = [term for term, n in docs_with[lang].items() if n >= least_docs]

        def shares(found):
            total = sum(found[t] for t in kept) + len(kept)
            return {t: 1 + 10 ** 9 * (found[t] + 1) // total for t in kept}

        share = {source: shares(found) for source, found in groups.items()}
        whole = shares(sum(groups.values(), Counter()))
        for source in groups:
            p = share[source]
            pairs = [(sum((p[t] - q[t]) ** 2 // q[t] for t in kept), item) for item, q in share.items() if item != source]
            terms = [((p[t] - whole[t]) ** 2 // whole[t], t) for t in kept if groups[source][t] and p[t] > whole[t]]
            for part, found in (("pair", pairs), ("term", terms)):
                ordered = sorted(found, key=lambda entry: (-entry[0], entry[1].encode()))
                result += [(lang, source, part, item, value, rank + 1) for rank, (value, item) in enumerate(ordered)
                           if part == "pair" or rank < top]
    return sorted(result)


@pytest.mark.parametrize("groups_per_block, terms_per_block", [(32, 20_000), (2, 5)])
def test_divergence_equals_a_full_calculation(spark, monkeypatch, groups_per_block, terms_per_block):
    monkeypatch.setattr(source_divergence, "GROUPS_PER_BLOCK", groups_per_block)
    monkeypatch.setattr(source_divergence, "TERMS_PER_BLOCK", terms_per_block)
    rows, docs = documents(spark, random.Random(4))
    got = source_divergence.source_divergence(docs, top_terms=7).collect()
    assert sorted(map(tuple, got)) == divergence_by_hand(rows, 3, 7)
    assert source_divergence.source_divergence(docs.limit(0)).count() == 0


def test_shares_are_exact_for_large_counts(spark):
    pairs = [(n, total) for total in (1, 7, 10 ** 12 + 39, 9 * 10 ** 15) for n in (1, total // 3 + 1, total) if n <= total]
    frame = spark.createDataFrame(pairs, "n long, total long")
    got = frame.select("n", "total", source_divergence._share(F.col("n"), F.col("total")).alias("share")).collect()
    assert all(row.share == 1 + 10 ** 9 * row.n // row.total for row in got)


# ------------------------------------------------------------------- spelling

def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("words_per_cell", [20_000, 4])
def test_spelling_variants_equal_all_pairs(spark, monkeypatch, words_per_cell):
    monkeypatch.setattr(spelling_trie, "WORDS_PER_CELL", words_per_cell)
    rng = random.Random(6)
    chain = " ".join(["abcdefg"] * 40 + ["abcdef"] * 20 + ["abcde"] * 10 + ["bcdefg"] * 5 + ["ABCDXFG"] * 5)
    rows, docs = documents(spark, rng, extra=[chain, "É" * 9000 + " ÉTAGE étage ÉTAGES ÉTAGE ÉTAGE ÉTAGES ÉTAGES×"])
    counts = Counter()
    for row in rows:
        counts.update(re.sub("[A-Z]", lambda m: m[0].lower(), run) for run in re.findall("[A-Za-zÀ-ÿ]+", row[1] or ""))
    kept = {word: n for word, n in counts.items() if len(word) >= 5 and n >= 3}
    near = {word: [other for other in kept if one_apart(word, other)] for word in kept}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-kept[other], other), default=None)
        forms[word] = best if best and kept[best] >= 2 * kept[word] else None
    want = set()
    for word, n in kept.items():
        root = word
        while forms[root]:
            root = forms[root]
        want.add((word, forms[word], root, n, len(near[word]), kept.get(forms[word])))
    got = [tuple(row) for row in spelling_trie.spelling_variants(docs).collect()]
    assert len(got) == len(want) and set(got) == want
    assert ("bcdefg", "abcdefg", "abcdefg", 5, 1, 40) in want
    assert spelling_trie.spelling_variants(docs.limit(0)).count() == 0


# -------------------------------------------------------------------- packing

def smallest_packing(lengths, capacity):
    """Fewest bins by trying every assignment."""
    best = len(lengths)

    def place(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(lengths):
            best = len(rooms)
            return
        for room in sorted(set(rooms)):
            if room >= lengths[i]:
                rest = list(rooms)
                rest.remove(room)
                place(i + 1, [*rest, room - lengths[i]])
        place(i + 1, [*rooms, capacity - lengths[i]])

    place(0, [])
    return best


def test_bounds_and_best_fit_enclose_the_smallest_packing():
    rng = random.Random(8)
    certified = 0
    for _ in range(150):
        capacity = rng.choice([10, 17, 30])
        lengths = np.array(sorted((rng.randrange(1, capacity + 1) for _ in range(rng.randrange(1, 9))), reverse=True))
        bins, places = sequence_packing.best_fit_decreasing(lengths, capacity)
        assert np.bincount(bins, lengths).max() <= capacity
        for used in range(bins.max() + 1):
            inside = sorted(zip(places[bins == used], lengths[bins == used]))
            assert [at for at, _ in inside] == [sum(n for _, n in inside[:i]) for i in range(len(inside))]
        smallest = smallest_packing(lengths.tolist(), capacity)
        bound = sequence_packing.fewest_bins(lengths, capacity)
        assert bound <= smallest <= bins.max() + 1
        certified += bound == smallest
    assert certified > 130


@pytest.mark.parametrize("pieces_per_group", [50_000, 40])
def test_packed_sequences_hold_every_document(spark, monkeypatch, pieces_per_group):
    from tokenizers import Tokenizer

    monkeypatch.setattr(sequence_packing, "PIECES_PER_GROUP", pieces_per_group)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    tokenizer = Tokenizer.from_str(definition)
    capacity = 64
    rows, docs = documents(spark, random.Random(2))
    packed = sequence_packing.pack_documents(docs, definition, end_id=0, capacity=capacity).persist()
    pieces, sequences = packed.collect(), {}
    joined = {row.sequence_id: np.frombuffer(row.ids, "<u2").tolist() for row in sequence_packing.join_sequences(packed).collect()}
    found = Counter()
    for row in pieces:
        ids = np.frombuffer(row.ids, "<u2")
        assert len(ids) == row.length and zlib.crc32(ids.astype("<u4").tobytes()) == row.ids_crc32
        assert joined[row.sequence_id][row.offset:row.offset + row.length] == ids.tolist()
        sequences[row.sequence_id] = sequences.get(row.sequence_id, 0) + row.length
        found[row.doc_id, row.piece, row.start, tuple(ids.tolist())] += 1
    want = Counter()
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
        want.update((doc_id, i, a, tuple(ids[a:b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:])))
    assert found == want
    assert {key: len(ids) for key, ids in joined.items()} == sequences and max(sequences.values()) <= capacity
    lengths = np.array([row.length for row in pieces])
    assert len(sequences) <= sequence_packing.fewest_bins(lengths, capacity) + 1
    assert sequence_packing.pack_documents(docs.limit(0), definition, end_id=0).count() == 0
