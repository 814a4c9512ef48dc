"""Language identification with a string kernel.

Two texts are as similar as the sets of their letter n-grams of length one to
three: the number shared, over the geometric mean of the sizes.  Kernel ridge
regression is fitted for each language against the rest on a Nyström
approximation through landmark texts.  The kernel is linear in the n-gram sets,
so landmarks and coefficients fold into one matrix, and a batch of texts is
scored by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GRAMS = 1 << 15
BATCH = 64
_FACTORS = (2654435761, 40503, 2246822519)


@cache
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def grams(text: str | None) -> np.ndarray:
    """Hashes of the text's letter n-grams; a run of other characters is one gap."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    letter = _letters()[points]
    if not letter.any():
        return np.zeros(0, np.int64)
    points = np.where(letter, points, 0)[letter | np.append(False, letter[:-1])]
    hashed, total = [], np.zeros(len(points), np.int64)
    for n, factor in enumerate(_FACTORS):
        total = total[: len(points) - n] + (points[n:] + n + 1) * factor
        hashed.append((total * 0x9E3779B1 >> 15) % GRAMS)
    return np.concatenate(hashed)


def presence(sets: list[np.ndarray]) -> np.ndarray:
    """One row per text of 0 and 1 / sqrt(size), so that products of rows are
    the kernel."""
    out = np.zeros((len(sets), GRAMS), np.float32)
    for row, found in zip(out, sets):
        row[found] = 1
    return out / np.sqrt(np.maximum(1, out.sum(axis=1, keepdims=True)))


def fit(sets: list[np.ndarray], labels: np.ndarray, landmarks: int, ridge: float) -> np.ndarray:
    """The folded matrix: a column of n-gram weights per distinct label."""
    chosen = np.linspace(0, len(sets) - 1, min(landmarks, len(sets))).astype(int)
    base = presence([sets[i] for i in chosen])
    values, vectors = np.linalg.eigh(base @ base.T + 1e-6 * np.eye(len(base)))
    root = vectors / np.sqrt(np.maximum(values, 1e-6)) @ vectors.T
    x = np.vstack([presence(sets[i : i + BATCH]) @ base.T for i in range(0, len(sets), BATCH)]) @ root
    goal = np.where(labels[:, None] == np.unique(labels), 1.0, -1.0)
    weights = np.linalg.solve(x.T @ x + ridge * np.eye(x.shape[1]), x.T @ goal)
    return (base.T @ (root @ weights)).astype(np.float32)


def _collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = pa.array([np.unique(grams(t)).astype(np.int32) for t in batch.column(2).to_pylist()], pa.list_(pa.int32()))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), sets], names=["label", "draw", "grams"])


def train(labelled: DataFrame, text_col: str = "text", label_col: str = "lang", per_label: int = 400, landmarks: int = 256, ridge: float = 0.1):
    """Fit on about ``per_label`` distinct texts of each label, drawn by a hash
    of the text.  Rows without a label or without letters teach nothing, repeated
    ones no more than one.  Labels are counted first, so only drawn texts are
    shuffled.  Returns the labels and the folded matrix."""
    rows = labelled.select(F.col(label_col).cast("string").alias("label"), F.col(text_col).cast("string").alias("text"))
    rows = rows.where(F.col("label").isNotNull() & F.col("text").rlike(r"\p{L}"))
    rows = rows.withColumn("hash", F.xxhash64("text"))
    counts = dict(rows.select("label", "hash").distinct().groupBy("label").count().collect())
    if not counts:
        return [], np.zeros((GRAMS, 0), np.float32)
    total = F.create_map(*[F.lit(x) for pair in counts.items() for x in pair])[F.col("label")]
    draw = F.pmod(F.shiftrightunsigned("hash", 16), F.lit(1 << 32))
    drawn = rows.withColumn("draw", draw).where(F.col("draw") / (1 << 32) * total < per_label)
    drawn = drawn.dropDuplicates(["label", "hash"])
    sample = drawn.select("label", "draw", "text").mapInArrow(_collect, "label string, draw bigint, grams array<int>").toPandas()
    if not len(sample):
        return [], np.zeros((GRAMS, 0), np.float32)
    sample = sample.sort_values(["draw", "label"])
    labels = sample["label"].to_numpy(str)
    return np.unique(labels).tolist(), fit(sample["grams"].tolist(), labels, landmarks, ridge)


def predictor(labels: list[str], matrix: np.ndarray):
    """A column function from text to ``struct<lang, score>``."""

    def predict(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        texts = texts.to_pylist()
        for at in range(0, len(texts), BATCH):
            sets = [grams(t) for t in texts[at : at + BATCH]]
            margins = presence(sets) @ matrix if labels else np.zeros((len(sets), 1))
            for found, row in zip(sets, margins):
                best = int(row.argmax())
                known = bool(labels) and len(found) > 0
                names.append(labels[best] if known else "und")
                scores.append(float(np.clip((1 + row[best]) / 2, 0, 1)) if known else 0.0)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=["lang", "score"])

    return F.arrow_udf(predict, "lang string, score double").asNondeterministic()


def identify(docs: DataFrame, labels: list[str], matrix: np.ndarray, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred``, one of the labels, and ``score`` (0 to 1, larger for
    a clearer case), which replace any columns of those names.  A text that is
    null or has no letter is ``und`` with score 0, and so is every text when
    nothing was learned."""
    found = docs.withColumn("lang_pred", predictor(labels, matrix)(F.col(text_col).cast("string")))
    return found.withColumn("score", F.col("lang_pred.score")).withColumn("lang_pred", F.col("lang_pred.lang"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document in ``folder``, learned from the labelled
    documents outside a held-out quarter."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    labels, matrix = train(docs.where(~held_out).select("text", "lang"))
    return identify(docs.select("doc_id", "text"), labels, matrix).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
