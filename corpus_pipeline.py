"""A corpus ready for training, from a folder of raw documents.

Documents of low quality go first, then near copies, then documents that hold
benchmark passages.  Personal data in the rest is replaced, and the sources are
mixed to their target weights.
"""

from __future__ import annotations

from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.llm.decontaminate import contamination
from docweave.llm.minmax_dedup import near_duplicates
from docweave.llm.mixture import add_copies
from docweave.llm.surrogates import pseudonymize
from docweave.llm.weak_quality import classify
from docweave.session import cut_lineage, recorded_paths, remove_paths

_staged: list[str] = []


def _stage(decide):
    """A stage that first removes the tables its predecessor staged.

    A stage's result must therefore be written before the next stage starts,
    as :func:`run` does.
    """

    @wraps(decide)
    def stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        remove_paths(spark, _staged)
        with recorded_paths() as made:
            result = decide(spark, docs, folder)
        _staged[:] = made
        return result

    return stage


@_stage
def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts.  Null texts and
    texts without words are not among them."""
    return classify(docs).where("quality_kept").select(docs.columns)


def _numbered(docs: DataFrame) -> DataFrame:
    """Each document as a struct ``row``, with a unique ``key``.  The table is
    written, so that every later read finds the same keys."""
    return cut_lineage(docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row")), "numbered")


@_stage
def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, the one of smallest id, of each near-duplicate group.
    Documents without an id come after all others."""
    rows = _numbered(docs)
    ids = rows.select("key", F.col("row.doc_id").alias("doc_id"))
    members = near_duplicates(rows, "key", "row.text").select("key", "component_id").join(ids, "key")
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "key")
    first = members.groupBy("component_id").agg(F.min(order).alias("first")).select("first.key")
    return rows.join(first, "key", "left_semi").select("row.*")


@_stage
def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that no benchmark item contaminates."""
    rows = _numbered(docs)
    found = contamination(rows, spark.read.parquet(f"{folder}/benchmark.parquet"), "key", "row.text")
    return rows.join(found.where("contaminated").select("key"), "key", "left_anti").select("row.*")


@_stage
def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in every text and count the characters anew."""
    replaced = pseudonymize(docs, key="docweave").select(docs.columns)
    return replaced.withColumn("n_chars", F.length("text").cast("long"))


@_stage
def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that the mix takes, with how often it takes them."""
    return add_copies(docs).where("copies > 0")


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("personal data", replace_personal_data),
    ("source mix", mix_to_weights),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each stage's result is
    written before the next one reads it, and removed once that is written."""
    docs, written = spark.read.parquet(f"{folder}/documents.parquet"), []
    for name, stage in STAGES:
        result = stage(spark, docs, folder)
        with recorded_paths() as made:
            docs = cut_lineage(result, name.replace(" ", "-"))
        remove_paths(spark, written)
        written = made
    remove_paths(spark, _staged)
    return docs
