"""Mixing sources to target weights by subset-sum fitting on document lengths.

Each source gets a share of all words by its weight.  Whole repeats of a source
fill most of its share; what remains is a budget of words.  Documents of one
length are interchangeable, so the budget is fitted on counts per length: most
of it by a proportional part of every length, the last 8192 words, or all of a
smaller budget, by a bounded knapsack over what is left.
Which documents of a length are taken follows from a seeded hash of their ids.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from docweave.session import cut_lineage

MOST_REPEATS = 3
KNAPSACK_WORDS = 1 << 14


def fit_counts(lengths: list[int], counts: list[int], budget: int) -> list[int]:
    """How many documents of each length to take so that their words come as
    close below ``budget`` as possible."""
    total = sum(n * c for n, c in zip(lengths, counts))
    if budget >= total:
        return list(counts)
    taken = [c * max(0, budget - KNAPSACK_WORDS // 2) // total for c in counts]
    rest = budget - sum(n * t for n, t in zip(lengths, taken))
    order = sorted((i for i in range(len(lengths)) if lengths[i] > 0), key=lambda i: -lengths[i])
    for i in order:
        more = min(counts[i] - taken[i], max(0, rest - KNAPSACK_WORDS // 2) // lengths[i])
        taken[i] += more
        rest -= more * lengths[i]
    # Bit s of `reached` says that some choice among the lots so far has s words.
    reached, lots = 1, []
    for i in order:
        left, lot = min(counts[i] - taken[i], rest // lengths[i]), 1
        while left > 0 and not reached >> rest & 1:
            lot = min(lot, left)
            lots.append((i, lot, reached))
            reached |= reached << lot * lengths[i] & (1 << rest + 1) - 1
            left, lot = left - lot, lot * 2
    at = reached.bit_length() - 1
    for i, lot, before in reversed(lots):
        if not before >> at & 1:
            taken[i] += lot
            at -= lot * lengths[i]
    return taken


def share_targets(sizes: dict[str | None, int], weights: tuple[float, ...] = (1, 2, 3)) -> dict[str | None, float]:
    """Words due to each source.  Sources in code point order, null last, weigh
    ``weights`` in turn and share all words; none gets more than three times
    its size, and what it cannot take is shared again by weight."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets, open_sources, left = {}, list(order), float(sum(sizes.values()))
    while open_sources:
        total = sum(weight[s] for s in open_sources)
        full = [s for s in open_sources if left * weight[s] / total > MOST_REPEATS * sizes[s]]
        for s in full or open_sources:
            targets[s] = float(MOST_REPEATS * sizes[s]) if full else left * weight[s] / total
        left -= sum(targets[s] for s in full)
        open_sources = [s for s in open_sources if s not in full] if full else []
    return targets


def _fit(group: pd.DataFrame) -> pd.DataFrame:
    group = group.sort_values("size")
    group["extra"] = fit_counts(group["size"].tolist(), group["n"].tolist(), int(group["budget"].iloc[0]))
    return group[["source_key", "size", "n", "extra"]]


def mix_sources(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", weights: tuple[float, ...] = (1, 2, 3), seed: int = 7
) -> DataFrame:
    """Say how often each document goes into the mix.

    Returns one row per row of ``docs``: the id, ``source``, ``size`` (words;
    0 for null), ``source_size``, ``target`` (words due to its source) and
    ``copies`` (0 to 3).  One row per source is handled on the driver; the rest
    is spread by source and length.  Documents that repeat an id are taken or
    left together.  Other columns are ignored.
    """
    rows = _sized(docs, id_col, text_col, source_col, seed, F.col(id_col).alias("id"))
    return _mix(rows, weights).select(F.col("id").alias(id_col), "source", "size", "source_size", "target", "copies")


def add_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", weights: tuple[float, ...] = (1, 2, 3), seed: int = 7
) -> DataFrame:
    """Return ``docs`` with the ``copies`` of :func:`mix_sources` as a new last
    column, which takes the place of one of that name.  Every row comes out
    once, whether its id is null, repeated or unique."""
    rows = _sized(docs, id_col, text_col, source_col, seed, F.struct("*").alias("row"))
    return _mix(rows, weights).select(F.col("row").withField("copies", F.col("copies")).alias("row")).select("row.*")


def _sized(docs: DataFrame, id_col: str, text_col: str, source_col: str, seed: int, carried: Column) -> DataFrame:
    """What the mix needs to know of each document, beside the column ``carried``."""
    size = F.regexp_count(F.coalesce(F.col(text_col).cast("string"), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    source = F.col(source_col).cast("string")
    key = F.when(source.isNull(), "").otherwise(F.concat(F.lit("="), source))
    draw = F.xxhash64(F.lit(seed), F.col(id_col).cast("string"))
    return cut_lineage(docs.select(carried, source.alias("source"), key.alias("source_key"), size.alias("size"), draw.alias("draw")), "sizes")


def _mix(rows: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    spark = rows.sparkSession
    lengths = cut_lineage(rows.groupBy("source_key", "size").agg(F.count("*").alias("n")), "lengths")
    sizes = {r[0][1:] if r[0] else None: r[1] for r in lengths.groupBy("source_key").agg(F.sum(F.col("n") * F.col("size"))).collect()}
    plan = []
    for name, target in share_targets(sizes, weights).items():
        repeats = min(MOST_REPEATS, int(target // sizes[name])) if sizes[name] else 0
        plan.append(("" if name is None else f"={name}", sizes[name], target, repeats, round(target - repeats * sizes[name])))
    plan = spark.createDataFrame(plan, "source_key string, source_size long, target double, repeats int, budget long")

    fitted = lengths.join(plan.select("source_key", "budget"), "source_key")
    fitted = fitted.groupBy("source_key").applyInPandas(_fit, "source_key string, size long, n long, extra long")
    cuts = _last_draws(rows, cut_lineage(fitted, "fitted"))
    out = rows.join(cuts, ["source_key", "size"], "left").join(plan, "source_key")
    extra = F.when(F.col("draw") <= F.col("cut"), 1).otherwise(0)
    return out.withColumn("copies", F.col("repeats") + extra)


def _last_draws(rows: DataFrame, fitted: DataFrame) -> DataFrame:
    """For each source and length, the hash of the last document to take.

    Hashes are first counted in 4096 ranges; only the range that holds the last
    document is put in order, so that a length shared by very many documents
    is never sorted in one task.
    """
    group = ["source_key", "size"]
    partly = fitted.where("extra > 0")
    ranged = rows.select(*group, "draw", F.shiftright("draw", 52).alias("range"))
    counted = ranged.groupBy(*group, "range").agg(F.count("*").alias("n")).join(partly.select(*group, "extra"), group)
    upto = F.sum("n").over(Window.partitionBy(*group).orderBy("range"))
    edge = counted.withColumn("upto", upto).where("upto >= extra and upto - n < extra")
    edge = edge.select(*group, "range", (F.col("extra") - F.col("upto") + F.col("n")).alias("nth"))
    ranked = ranged.join(edge, [*group, "range"]).withColumn("rank", F.row_number().over(Window.partitionBy(*group, "range").orderBy("draw")))
    return ranked.where("rank = nth").select(*group, F.col("draw").alias("cut"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The words that the mix takes of every document in ``folder``."""
    mixed = mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
