"""Toxicity scores from weak supervision.

Word lists and patterns vote on every text.  No voter is trusted: a label model
with a hidden class explains how often each combination of votes occurs in the
whole corpus.  In each class it fits how often every voter fires and how pairs
of voters fire together, so voters that repeat each other count once.  Known
labels join as one more noisy witness, and word stems that they single out form
one more voter, which reaches languages that no list covers.

The model turns votes into the probability that a text is toxic.  A linear
classifier on votes and word stems learns from these probabilities, which also
gives weight to stems that no voter knows.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import text_bytes
from tidemark.session import shared_dir

# Words of abuse by what they attack.
LEXICONS = {
    "wit": "idiot idiots moron morons stupid dumb imbecile fool retard brainless",
    "worth": "loser losers worthless pathetic useless failure nobody",
    "dirt": "scum trash filth filthy vermin garbage pig pigs rat",
    "disgust": "disgusting revolting vile repulsive gross ugly sickening",
    "mockery": "clown clowns jerk coward crybaby freak creep",
    "abuse": "bastard bitch asshole shit fuck fucking damn whore slut",
}
PATTERNS = {
    "address": re.compile(rb"\b(?:you|he|she|they)(?: are| is|'re|'s) (?:such )?an? \w+"),
    "shouting": re.compile(rb"!!"),
}
VOTERS = [*LEXICONS, *PATTERNS, "stems"]
WORD_LISTS = [frozenset(words.encode().split()) for words in LEXICONS.values()]
STEM_BYTES = 6
# Signs outside ASCII, and letters of scripts that set no blanks between words.
SIGNS = re.compile("[\u00a0-\u00a9\u00ab-\u00b4\u00b6-\u00b9\u00bb-\u00bf\u2000-\u206f\u3000-\u3004\u3008-\u3020\u3030"
                   "\uff01-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]")
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3021-\u302f\u3040-\u30ff\u3400-\u9fff"
                      "\uf900-\ufaff\U00020000-\U0003ffff]+")
BEYOND_LATIN = re.compile(rb"\xc2|[\xe0-\xf4]")
NOT_WORD = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def _distinct_words(text: bytes) -> set[bytes]:
    """The words of a text, or pairs of neighbouring letters where no blanks part words."""
    text, pairs = text.lower(), set()
    if BEYOND_LATIN.search(text):
        parted = SIGNS.sub(" ", text.decode(errors="replace"))
        pairs = {run[i:i + 2].encode() for run in UNSPACED.findall(parted) for i in range(max(len(run) - 1, 1))}
        text = UNSPACED.sub(" ", parted).encode()
    return pairs | set(text.translate(NOT_WORD).split())


def _stems(words: set[bytes]) -> set[bytes]:
    """The words' stems; one that two or three different words share also counts with that number."""
    shared = Counter(word[:STEM_BYTES] for word in words)
    return {*shared, *(stem + b" 2" for stem, n in shared.items() if n > 1),
            *(stem + b" 3" for stem, n in shared.items() if n > 2)}


def _fired(text: bytes, words: set[bytes], stems: set[bytes], learned: frozenset[bytes]) -> list[bool]:
    """Which of ``VOTERS`` fire on the text."""
    return [*(not words.isdisjoint(lexicon) for lexicon in WORD_LISTS),
            *(pattern.search(text) is not None for pattern in PATTERNS.values()), not learned.isdisjoint(stems)]


def sampled_stems(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """``belief, stands_for, votes, stems`` of the bounded number of ``chosen`` documents."""
    def stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [list(_stems(_distinct_words(text))) for text in batch.column(3).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(own, pa.list_(pa.binary()))],
                                             ["belief", "stands_for", "votes", "stems"])

    return (docs.join(F.broadcast(chosen), "doc_id").select("belief", "stands_for", "votes", "text")
                .mapInArrow(stems, "belief double, stands_for double, votes int, stems array<binary>")).checkpoint()


def telling_stems(sample: DataFrame, most: int, least_precision: float = 0.0) -> list[bytes]:
    """The stems whose presence changes the belief most, at most ``most`` of them."""
    base = sample.agg(F.avg("belief")).first()[0] or 0.0
    expected = F.col("n") * base + 1e-9
    stems = (sample.select("belief", F.explode("stems").alias("stem")).groupBy("stem")
                   .agg(F.count(F.lit(1)).alias("n"), F.sum("belief").alias("toxic"))
                   .where((F.col("n") >= 3) & (F.col("toxic") >= least_precision * F.col("n")))
                   .orderBy(F.desc((F.col("toxic") - expected) ** 2 / expected), "stem").limit(most))
    return [bytes(row["stem"]) for row in stems.collect()]


def _share(column: str, number: float) -> Column:
    """A hashed draw that is true for ``number`` of all rows."""
    return F.pmod(F.xxhash64(column, F.lit("sample")), F.lit(1_000_000)) < F.lit(number * 1_000_000)


def learn_voter(docs: DataFrame, known: DataFrame, most_rows: int, most_stems: int) -> frozenset[bytes]:
    """Stems that mark the toxic among at most about ``most_rows`` labelled texts."""
    sizes = {row["label"]: row["count"] for row in known.groupBy("label").count().collect()}
    shares = [min(1.0, most_rows / 2 / max(sizes.get(label, 0), 1)) for label in (0, 1)]
    chosen = (known.where(F.col("label").isin(0, 1))
                   .where(F.when(F.col("label") == 1, _share("doc_id", shares[1])).otherwise(_share("doc_id", shares[0])))
                   .select("doc_id", F.col("label").cast("double").alias("belief"), F.lit(1.0).alias("stands_for"),
                           F.lit(0).alias("votes")))
    return frozenset(telling_stems(sampled_stems(docs, chosen), most_stems, least_precision=0.8))


def collect_votes(docs: DataFrame, learned: frozenset[bytes]) -> DataFrame:
    """``doc_id, votes``: one bit per voter that fires on ``doc_id, text``."""
    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes = []
            for text in batch.column(1).to_pylist():
                words = _distinct_words(text)
                fired = _fired(text, words, _stems(words), learned)
                votes.append(sum(flag << i for i, flag in enumerate(fired)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(votes, pa.int32())], ["doc_id", "votes"])

    return docs.mapInArrow(vote, "doc_id long, votes int")


@dataclass
class LabelModel:
    """What the label model found: the share of the class, how often each voter
    fires in either class, how voters correlate within a class, and the
    probability of the class for every combination of votes."""

    share: float
    rates: np.ndarray
    correlations: np.ndarray
    posterior: np.ndarray


def fit_label_model(counts: np.ndarray, rounds: int = 40) -> LabelModel:
    """Fit a hidden class to ``counts[votes, label]``; label 2 means unknown.

    Within a class, votes follow a log-linear law with a weight for every voter
    and every pair.  Expectation and maximisation alternate over the table of
    combinations, whose size depends on the number of voters alone.
    """
    voters = len(VOTERS)
    fired = (np.arange(2 ** voters)[:, None] >> np.arange(voters)) & 1
    first, second = np.triu_indices(voters, 1)
    features = np.hstack([fired, fired[:, first] * fired[:, second]]).astype(float)
    weights = np.zeros((2, features.shape[1]))
    belief = np.where(fired[:, :len(LEXICONS)].any(axis=1), 0.9, 0.05)[:, None].repeat(3, axis=1)
    law = np.zeros((2, len(fired)))
    for _ in range(rounds):
        mass = np.stack([(counts * (1 - belief)), counts * belief])
        share = (mass[1].sum() + 1) / (counts.sum() + 2)
        label = mass[:, :, :2].sum(axis=1) + 1
        label = np.hstack([label / label.sum(axis=1, keepdims=True), np.ones((2, 1))])
        for c in (0, 1):
            seen = mass[c].sum(axis=1)
            total = max(seen.sum(), 1e-9)
            for _ in range(8):
                law[c] = np.exp(features @ weights[c] - (features @ weights[c]).max())
                law[c] /= law[c].sum()
                expected = law[c] @ features
                spread = (features * law[c][:, None]).T @ features - np.outer(expected, expected)
                pull = (seen @ features) / total - expected - 1e-3 * weights[c]
                step = np.linalg.solve(spread + 1e-3 * np.eye(len(spread)), pull)
                weights[c] += step * min(1.0, 2.0 / max(np.abs(step).max(), 1e-9))
        odds = (np.log(share) - np.log1p(-share) + np.log(law[1] + 1e-12) - np.log(law[0] + 1e-12))[:, None] \
            + np.log(label[1]) - np.log(label[0])
        belief = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    rates = law @ fired
    correlations = np.stack([np.nan_to_num(_correlation(fired, p)) for p in law])
    return LabelModel(share, rates, correlations, belief)


def _correlation(fired: np.ndarray, law: np.ndarray) -> np.ndarray:
    mean = law @ fired
    spread = (fired * law[:, None]).T @ fired - np.outer(mean, mean)
    scale = np.sqrt(np.maximum(np.diag(spread), 1e-12))
    return spread / np.outer(scale, scale)


def fit_linear(rows: np.ndarray, target: np.ndarray, weight: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    """Logistic regression on 0/1 ``rows`` and soft targets; the intercept comes last."""
    x = np.hstack([rows, np.ones((len(rows), 1), np.float32)]).astype(np.float64)
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-6
    beta = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        gradient = x.T @ (weight * (target - p)) - ridge * beta
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + np.diag(ridge), gradient)
        beta += step * min(1.0, 3.0 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-4:
            break
    return beta


def learn_weights(docs: DataFrame, votes: DataFrame, model: LabelModel, counts: np.ndarray, most_rows: int,
                  most_stems: int) -> tuple[dict[bytes, float], list[float], float]:
    """Weights of stems and of voters and the intercept, learned on at most about ``most_rows`` texts.

    Half of the sample comes from texts on which a voter fired, half from the
    rest; each row counts for as many as it stands for.
    """
    shares = [min(1.0, most_rows / 2 / max(n, 1)) for n in (counts[0].sum(), counts[1:].sum())]
    beliefs = F.array(*[F.lit(float(p)) for p in model.posterior.ravel()])
    quiet = F.col("votes") == 0
    chosen = (votes.where(F.when(quiet, _share("doc_id", shares[0])).otherwise(_share("doc_id", shares[1])))
                   .select("doc_id", F.element_at(beliefs, F.col("votes") * 3 + F.col("label") + 1).alias("belief"),
                           F.when(quiet, 1 / shares[0]).otherwise(1 / shares[1]).alias("stands_for"), "votes"))
    sample = sampled_stems(docs, chosen)
    stems = telling_stems(sample, most_stems)
    place = {stem: i for i, stem in enumerate(stems)}
    known = F.array_intersect("stems", F.array(*map(F.lit, stems)).cast("array<binary>"))
    rows = sample.select("belief", "stands_for", "votes", known.alias("stems")).collect()
    x = np.zeros((len(rows), len(stems) + len(VOTERS)), np.float32)
    for i, row in enumerate(rows):
        x[i, [place[bytes(stem)] for stem in row["stems"]]] = 1
        x[i, len(stems):] = [row["votes"] >> voter & 1 for voter in range(len(VOTERS))]
    beta = fit_linear(x, np.array([r["belief"] for r in rows]), np.array([r["stands_for"] for r in rows]))
    return dict(zip(stems, beta.tolist())), beta[len(stems):-1].tolist(), float(beta[-1])


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", most_rows: int = 20_000, most_stems: int = 400) -> DataFrame:
    """``doc_id, score``: the probability that each text is toxic.

    ``labels`` holds ids with a known 0 or 1 and may be empty.  An absent text
    counts as empty and gets the score of a text without telling words.
    Rows that share an id are scored one by one; a label of that id holds for all.
    ``most_rows`` bounds the samples that the learned voter and the classifier
    are fitted on; votes, the label model and the scores cover all texts.
    """
    shared_dir(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_bytes(text_col).alias("text"))
    known = labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("int").alias("label"))
    learned = learn_voter(rows, known, most_rows, most_stems)
    label = F.when(F.col("label").isin(0, 1), F.col("label")).otherwise(2)
    votes = (collect_votes(rows, learned).join(known, "doc_id", "left")
             .select("doc_id", "votes", label.alias("label"))).checkpoint()
    counts = np.zeros((2 ** len(VOTERS), 3))
    for row in votes.groupBy("votes", "label").agg(F.count(F.lit(1)).alias("n")).collect():
        counts[row["votes"], row["label"]] = row["n"]
    weights, trust, intercept = learn_weights(rows, votes, fit_label_model(counts), counts, most_rows, most_stems)
    telling = frozenset(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals = []
            for text in batch.column(1).to_pylist():
                words = _distinct_words(text)
                stems = _stems(words)
                totals.append(intercept + sum(weights[stem] for stem in telling & stems)
                              + sum(compress(trust, _fired(text, words, stems, learned))))
            scores = 1 / (1 + np.exp(-np.clip(np.array(totals, float), -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    return rows.mapInArrow(score, "doc_id long, score double")
