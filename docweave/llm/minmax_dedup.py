"""Near-duplicate documents by min-max hashing of word shingles.

Every permutation of the shingles gives two signature values, the smallest and
the largest hash, so a signature of 128 values costs 64 permutations.  Bands of
four values, each from another permutation, collect candidates: two documents
of similarity 0.75 miss all 32 bands five times in a million, more similar ones
less often.  Every link is then confirmed on the full sets of shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.llm.components import linked_groups
from docweave.llm.shingles import mix, shingle_sets
from docweave.session import cut_lineage

PERMUTATIONS = 64
SLICE = 4096
BLOCK_SHINGLES = 1 << 17
BLOCK_DOCUMENTS = 1 << 10
_numbers = np.random.default_rng(20240229)
_FACTORS = _numbers.integers(0, 1 << 63, (PERMUTATIONS, 1), np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _numbers.integers(0, 1 << 63, (PERMUTATIONS, 1), np.uint64) * np.uint64(2)


def min_max(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest and the largest hash of a set under each permutation."""
    low = np.full(PERMUTATIONS, np.iinfo(np.uint64).max, np.uint64)
    high = np.zeros(PERMUTATIONS, np.uint64)
    for at in range(0, len(shingles), SLICE):
        hashed = shingles[at : at + SLICE] * _FACTORS + _SHIFTS
        np.minimum(low, hashed.min(axis=1), out=low)
        np.maximum(high, hashed.max(axis=1), out=high)
    return low, high


def band_keys(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """One key per band: two minima and two maxima of four permutations, and
    the band's number.  Rows are documents."""
    parts = (low[:, 0::2], low[:, 1::2], np.roll(high, -2, axis=1)[:, 0::2], np.roll(high, -3, axis=1)[:, 0::2])
    keys = np.arange(PERMUTATIONS // 2, dtype=np.uint64)[None, :].repeat(len(low), axis=0)
    for part in parts:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + part)
    return keys


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE):
            part = batch.slice(at, SLICE)
            sets = [(len(s), s.sum(dtype=np.uint64), mix(s).sum(dtype=np.uint64), *min_max(s)) for s in shingle_sets(part.column(1))]
            sizes, first, second, low, high = (np.array(x) for x in zip(*sets))
            keys = band_keys(low, high).view(np.int64)
            bands = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, keys.shape[1], dtype=np.int32), keys.ravel())
            columns = [part.column(0), pa.array(sizes, pa.int64()), pa.array(first.view(np.int64)), pa.array(second.view(np.int64)), bands]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "n_shingles", "set_a", "set_b", "bands"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE // 8):
            part = batch.slice(at, SLICE // 8)
            sets = pa.array([s.view(np.int64) for s in shingle_sets(part.column(1))], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([part.column(0), sets], names=["id", "shingles"])


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 75) -> DataFrame:
    """Group documents that share at least ``percent`` % of their shingles.

    Returns one row per row of ``docs``: the id, ``n_shingles``,
    ``component_id`` (the smallest id reachable over links) and ``kept`` (true
    for the document that carries its component's id).  A null or wordless text
    links with nothing.  Rows that repeat an id count as one document; a row
    without an id is its own component, with a null ``component_id``, and is
    kept.  Other columns are ignored.

    Documents with equal sets are first reduced to one representative, so
    thousands of exact copies cost one row each.  Each representative is then
    compared with one leading document of its buckets, which joins most groups.
    Buckets that still span several components are compared in full, block by
    block, so no candidate link between components is left unchecked and no
    pair is written unless it joins two components.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    signed = cut_lineage(
        texts.mapInArrow(_signatures, f"id {kind}, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>"),
        "signatures",
    )
    usable = signed.where("n_shingles > 0 and id is not null")
    same = ["n_shingles", "set_a", "set_b"]
    classes = cut_lineage(usable.groupBy(*same).agg(F.min("id").alias("rep")), "classes")
    bands = usable.join(classes.select(F.col("rep").alias("id")), "id", "left_semi")
    bands = bands.select("id", "n_shingles", F.explode("bands").alias("bucket"))
    shared = bands.groupBy("bucket").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    buckets = cut_lineage(bands.join(shared.select("bucket"), "bucket"), "buckets")
    alike = texts.join(buckets.select("id").distinct(), "id", "left_semi")
    sets = cut_lineage(alike.mapInArrow(_sets, f"id {kind}, shingles array<bigint>"), "sets")

    links = cut_lineage(_leader_links(buckets, sets, percent), "links")
    rest = _open_links(buckets, linked_groups(links), sets, percent)
    owner = linked_groups(links.union(rest))

    # Components are settled per class, so copies are looked up once.  Classes are
    # read from a table, which lets Spark split the rows of a very common text.
    settled = classes.join(owner.toDF("rep", "component"), "rep", "left").select(*same, F.coalesce("component", "rep").alias("component"))
    found = signed.select("id", *same).join(settled, same, "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return found.select(
        F.col("id").alias(id_col),
        "n_shingles",
        component.alias("component_id"),
        (F.col("id").isNull() | (F.col("id") == component)).alias("kept"),
    )


def _leader_links(buckets: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Compare each document with the leader (smallest id) it shares most
    buckets with, and return the pairs that are similar enough."""
    leaders = buckets.groupBy("bucket").agg(F.min("id").alias("a"))
    votes = buckets.withColumnRenamed("id", "b").join(leaders, "bucket").where("a < b").groupBy("a", "b").agg(F.count("*").alias("votes"))
    pairs = votes.groupBy("b").agg(F.max_by("a", F.struct("votes", "a")).alias("a"))
    both = pairs.join(sets.toDF("b", "set_b"), "b").join(sets.toDF("a", "set_a"), "a")
    both = both.select("a", "b", F.size("set_a").alias("n_a"), F.size("set_b").alias("n_b"), F.size(F.array_intersect("set_a", "set_b")).alias("n"))
    return both.where(f"n > 0 and 100L * n >= {percent} * (n_a + n_b - n)").select("a", "b")


def _open_links(buckets: DataFrame, owner: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Find the links between components that share a bucket, comparing each
    pair of the bucket's blocks in one step, wherever Spark places it."""
    rows = _meetings(buckets, owner)
    kind = rows.schema["id"].dataType.simpleString()
    dealt = rows.join(sets, "id").repartition("meeting").sortWithinPartitions("meeting", "id")
    return dealt.select("meeting", "side", "id", "component", "shingles").mapInArrow(_compare_blocks(percent), f"a {kind}, b {kind}").distinct()


def _meetings(buckets: DataFrame, owner: DataFrame) -> DataFrame:
    """Cut the buckets that span several components into blocks, and list the
    documents of each pair of blocks as one ``meeting``.

    A block has about ``BLOCK_SHINGLES`` shingles or ``BLOCK_DOCUMENTS``
    documents, whichever is reached first: the memory for a comparison grows
    with the square of the documents, however short they are.  A component that
    fills a block gets blocks of its own, which do not meet each other, so a
    few strays beside a large group cost one comparison per block.
    """
    rows = buckets.join(owner.toDF("id", "component"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    sizes = rows.groupBy("bucket", "component").agg(F.greatest(F.sum("n_shingles") / BLOCK_SHINGLES, F.count("*") / BLOCK_DOCUMENTS).alias("blocks"))
    large = F.when(F.col("blocks") > 1, F.struct("component", F.ceil("blocks").cast("int").alias("parts")))
    shared = F.ceil(F.sum(F.when(F.col("blocks") <= 1, F.col("blocks")))).cast("int")
    spread = sizes.groupBy("bucket").agg(F.count("*").alias("n"), F.collect_list(large).alias("large"), F.coalesce(shared, F.lit(0)).alias("shared"))
    rows = rows.join(spread.where("n > 1"), "bucket")

    # A block belongs to one large component, or is shared by small ones.
    own = F.get(F.filter("large", lambda x: x["component"] == F.col("component")), F.lit(0))
    rows = rows.withColumn("own", own)
    block = lambda component, part: F.xxhash64("bucket", component, part)
    none = F.lit(None).cast(rows.schema["component"].dataType)
    parts = F.coalesce(F.col("own.parts"), F.greatest("shared", F.lit(1)))
    rows = rows.withColumn("block", block(F.col("own.component"), F.pmod(F.hash("id"), parts)))
    numbers = lambda n: F.filter(F.sequence(F.lit(0), n), lambda part: part < n)
    others = F.filter("large", lambda x: ~F.coalesce(x["component"] == F.col("own.component"), F.lit(False)))
    others = F.flatten(F.transform(others, lambda x: F.transform(numbers(x["parts"]), lambda part: block(x["component"], part))))
    rows = rows.withColumn("other", F.explode(F.concat(F.transform(numbers(F.col("shared")), lambda part: block(none, part)), others)))
    meeting = F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other"))
    side = F.when(F.col("block") < F.col("other"), -1).when(F.col("block") > F.col("other"), 1).otherwise(0)
    return rows.select(meeting.alias("meeting"), side.alias("side"), "id", "component")


def _compare_blocks(percent: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE // 8):
                held.append(batch.slice(at, SLICE // 8))
                rows = pa.Table.from_batches(held).combine_chunks()
                keys = rows["meeting"].to_numpy()
                cuts = np.flatnonzero(np.diff(keys)) + 1
                yield from _linked(rows, np.concatenate([[0], cuts]), percent)
                held = rows.slice(cuts[-1] if len(cuts) else 0).to_batches()
        if held:
            rows = pa.Table.from_batches(held)
            yield from _linked(rows, np.array([0, rows.num_rows]), percent)

    return compare


def _forest(near: np.ndarray, component: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links of a symmetric matrix that connect all the components it connects:
    for each group one fewer than it has components."""
    new, parent = np.ones(len(near), bool), np.full(len(near), -1)
    for root in np.flatnonzero(near.any(axis=1)):
        reached = [root] if new[root] else []
        new[root] = False
        while reached:
            at = reached.pop()
            following = np.flatnonzero((near[at] | (component == component[at])) & new)
            parent[following] = np.where(component[following] == component[at], -1, at)
            # Documents of a component reached over one link need no other.
            _, first = np.unique(component[following], return_index=True)
            others = np.setdiff1d(np.arange(len(following)), first)
            parent[following[others]] = -1
            joined = new & np.isin(component, component[following])
            new[joined] = False
            reached += np.flatnonzero(joined).tolist()
    linked = np.flatnonzero(parent >= 0)
    return parent[linked], linked


def _linked(rows: pa.Table, cuts: np.ndarray, percent: int) -> Iterator[pa.RecordBatch]:
    """Links between components that connect all documents found to be alike in
    each complete meeting ``rows[cuts[i]:cuts[i + 1]]``, without cycles."""
    found = []
    for start, stop in zip(cuts[:-1], cuts[1:]):
        part = rows.slice(start, stop - start).combine_chunks()
        sides, (_, component) = part["side"].to_numpy(), np.unique(part["component"].to_numpy(zero_copy_only=False), return_inverse=True)
        shared, sizes = shared_shingles(part["shingles"].combine_chunks())
        near = (shared > 0) & (100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared))
        near &= (component[:, None] != component[None, :]) & ((sides[:, None] != sides[None, :]) | (sides == 0)[:, None])
        a, b = _forest(near | near.T, component)
        found.append((start + a, start + b))
    if found:
        a, b = (np.concatenate(x) for x in zip(*found))
        yield from pa.table({"a": rows["id"].take(a), "b": rows["id"].take(b)}).to_batches()


def shared_shingles(sets: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The number of shingles that each two of the sets share, as products of
    0/1 matrices, and the size of each set."""
    sizes = np.diff(sets.offsets.to_numpy())
    values, owner = sets.flatten().to_numpy(), np.repeat(np.arange(len(sizes)), sizes)
    _, column, count = np.unique(values, return_inverse=True, return_counts=True)
    owner, column = owner[count[column] > 1], column[count[column] > 1]
    _, column = np.unique(column, return_inverse=True)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(sizes), len(sizes)))
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, SLICE):
        here = slice(*np.searchsorted(column, [low, low + SLICE]))
        present = np.zeros((len(sizes), min(SLICE, int(column[-1]) + 1 - low)), np.float32)
        present[owner[here], column[here] - low] = 1
        shared += present @ present.T
    return shared, sizes


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document in ``folder``."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
