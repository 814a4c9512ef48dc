"""A quality classifier trained without labels.

Simple heuristics vote on every document.  Expectation maximisation over the
counts of all vote patterns estimates how reliable each heuristic is and how
likely each pattern means a good document.  These likelihoods then train a
linear scorer on hashed features of a bounded sample, and it scores every text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.llm.shingles import mix, word_batches
from docweave.session import cut_lineage

BUCKETS = 1024
VOTERS = ("marks", "capitals", "repeated words", "repeated pairs", "word ends", "sentences")
ABSTAIN, BAD, GOOD = 0, 1, 2

#: Shape of a byte: letters, capitals, digits, space, line break; marks keep their own.
_SHAPES = np.arange(256, dtype=np.uint32)
_SHAPES[48:58], _SHAPES[65:91], _SHAPES[97:123], _SHAPES[128:] = 1, 2, 3, 3
_MARKS = np.array([33 <= c < 127 and not chr(c).isalnum() and chr(c) not in ".,;:'\"?!()-" for c in range(256)])


def _vote(value: float, good: float, bad: float) -> int:
    """Good on one side of the first bound, bad beyond the second, else none."""
    sign = 1 if good < bad else -1
    return GOOD if sign * value < sign * good else BAD if sign * value > sign * bad else ABSTAIN


def describe(texts: pa.Array) -> Iterator[tuple[tuple[int, ...], np.ndarray]]:
    """Yield the heuristics' votes and the hashed features of each text."""
    for data, bounds, words, at in word_batches(texts):
        shapes = _SHAPES[data]
        triples = (shapes[:-2] << 16 | shapes[1:-1] << 8 | shapes[2:]) * np.uint32(2654435761) >> np.uint32(22) if len(data) > 2 else shapes[:0]
        marks, ends = np.cumsum(np.append(0, _MARKS[data])), np.isin(data, (33, 46, 63))
        pairs = mix(words[:-1] * np.uint64(3) + words[1:]) if len(words) > 1 else words[:0]
        for a, b, first, last in zip(bounds[:-1], bounds[1:], at[:-1], at[1:]):
            n, here = int(last - first), shapes[a:b]
            counts = np.bincount(triples[a : max(a, b - 2)], minlength=BUCKETS).astype(np.float32)
            again = float(np.mean(words[first + 1 : last] == words[first : last - 1])) if n > 1 else 0.0
            varied = len(np.unique(pairs[first : last - 1])) / (n - 1) if n > 1 else 1.0
            upper, lower = np.count_nonzero(here == 2), np.count_nonzero(here == 3)
            gaps = np.count_nonzero((here[1:] == 32) | (here[1:] == 10)) or 1
            ended = np.count_nonzero(((here[1:] == 32) | (here[1:] == 10)) & (here[:-1] > 3)) / gaps
            length = n / max(1, np.count_nonzero(ends[a:b]))
            votes = (
                _vote((marks[b] - marks[a]) / max(1, b - a), 0.01, 0.03),
                _vote(upper / max(1, upper + lower), 0.1, 0.25),
                _vote(again, 0.03, 0.1),
                _vote(varied, 0.8, 0.6) if n >= 20 else ABSTAIN,
                _vote(ended, 0.3, 0.45) if n >= 20 else ABSTAIN,
                _vote(length, 40, 80) if n >= 20 else ABSTAIN,
            )
            features = np.sqrt(counts / max(1.0, counts.sum()))
            features[0], features[1] = 2 * np.sqrt(again), 2 * np.sqrt(1 - varied)
            yield votes, features


def _votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes = [sum(v * 3**i for i, v in enumerate(votes)) for votes, _ in describe(batch.column(1))]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes, pa.int32())], names=["draw", "votes"])


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(sum(v * 3**i for i, v in enumerate(votes)), x.tobytes()) for votes, x in describe(batch.column(1))]
        codes, features = zip(*rows) if rows else ((), ())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes, pa.int32()), pa.array(features, pa.binary())], names=["draw", "votes", "features"])


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """The probability that documents with each vote pattern are good.

    ``patterns`` has a row per pattern and a column per voter.  Voters count as
    independent given the true class, and as better than chance at first.
    """
    cast = patterns[:, :, None] == np.arange(3)
    good = (1 + (patterns == GOOD).sum(1)) / (2 + (patterns != ABSTAIN).sum(1))
    for _ in range(rounds):
        likelihood = []
        for weight in (counts * good, counts * (1 - good)):
            share = (1 + np.einsum("p,pvk->vk", weight, cast)) / (3 + weight.sum())
            likelihood.append(np.log(1 + weight.sum()) + np.einsum("pvk,vk->p", cast, np.log(share)))
        good = 1 / (1 + np.exp(np.clip(likelihood[1] - likelihood[0], -50, 50)))
    return good


def fit(features: np.ndarray, target: np.ndarray, rounds: int = 400, rate: float = 4.0, decay: float = 1e-4) -> np.ndarray:
    """Logistic regression on soft labels; the last weight is the intercept."""
    x, target = np.hstack([features, np.ones((len(features), 1), np.float32)]), target.astype(np.float32)
    w, speed = np.zeros(x.shape[1], np.float32), np.zeros(x.shape[1], np.float32)
    for _ in range(rounds):
        guess = 1 / (1 + np.exp(-np.clip(x @ w, -50, 50)))
        speed = 0.9 * speed - rate * ((guess - target) @ x / len(x) + decay * w)
        w += speed
    return w


def scorer(weights: np.ndarray):
    """A column function that scores texts; it is kept out of filters, so that
    each text is scored once."""

    def score(texts: pa.Array) -> pa.Array:
        scores = np.array([x @ weights[:-1] + weights[-1] for _, x in describe(texts)], float)
        return pa.array(1 / (1 + np.exp(-np.clip(scores, -50, 50))))

    return F.arrow_udf(score, "double").asNondeterministic()


def classify(docs: DataFrame, text_col: str = "text", sample_rows: int = 5000, least: float = 0.2) -> DataFrame:
    """Score the quality of every text.

    Returns ``docs`` with two more columns, which replace any of the same name:
    ``quality_score`` (0 to 1) and ``quality_kept`` (a score of ``least`` or
    more).  A null or wordless text scores 0.  The scorer is trained on about
    ``sample_rows`` distinct texts drawn by a hash of the text, so equal texts
    and reruns get equal scores.
    """
    text = F.col(text_col).cast("string")
    worded = text.rlike(r"[^\x20\x09-\x0D]")
    texts = docs.where(worded).select(F.xxhash64(text).alias("draw"), text.alias("text"))
    voted = cut_lineage(texts.mapInArrow(_votes, "draw bigint, votes int"), "votes")
    counted = voted.groupBy("votes").agg(F.count("*").alias("n")).orderBy("votes").collect()
    weights = np.zeros(BUCKETS + 1)
    if counted:
        codes, counts = np.array([r["votes"] for r in counted]), np.array([r["n"] for r in counted])
        good = estimate(codes[:, None] // 3 ** np.arange(len(VOTERS)) % 3, counts)
        bound = int(min(1.0, sample_rows / voted.select("draw").distinct().count()) * (1 << 32))
        drawn = texts.where(F.pmod(F.shiftrightunsigned("draw", 16), F.lit(1 << 32)) < bound).dropDuplicates(["draw"])
        sample = drawn.mapInArrow(_features, "draw bigint, votes int, features binary").toPandas().sort_values("draw")
        if len(sample):
            features = np.frombuffer(b"".join(sample["features"]), np.float32).reshape(len(sample), BUCKETS)
            weights = fit(features, good[np.searchsorted(codes, sample["votes"])])
    scored = docs.withColumn("quality_score", scorer(weights)(text))
    score = F.when(F.coalesce(worded, F.lit(False)), F.col("quality_score")).otherwise(0.0)
    return scored.withColumn("quality_score", score).withColumn("quality_kept", F.col("quality_score") >= least)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document in ``folder``."""
    return classify(spark.read.parquet(f"{folder}/documents.parquet")).select("doc_id", "quality_score", "quality_kept")
