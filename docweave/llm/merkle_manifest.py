"""A manifest that proves which rows a dataset holds.

Every row is a leaf of a hash tree of its part (such as a language), and the
parts' roots are the leaves of a tree above them.  A level of an aligned block
of nodes is kept as one string of hex digests of equal width: parents are
hashes of its substrings, and a node's siblings are the substrings on either
side of it.  The roots of the blocks go through the same steps as nodes of the
next pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docweave.session import fresh_path

FANOUT = 8
DIGITS = 64
LEVELS = 4
BLOCK = FANOUT**LEVELS
RESULTS = ("subroot", "root", "path")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def row_digest(*values: Column) -> Column:
    """SHA-256 of the values in order, each as its length in bytes, a colon and
    its text, or ``-`` if null, so that no two different rows read alike."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _numbered(nodes: DataFrame, order: list[str]) -> tuple[DataFrame, int]:
    """Number the nodes of each ``tree`` from 0 in ``order`` and add the tree's
    size ``n``; also return the largest size.

    The nodes are written in sorted ranges.  A node's number is its line in its
    file plus the nodes of its tree in earlier files, so no task ever holds a
    whole tree.
    """
    spark, path = nodes.sparkSession, fresh_path(nodes.sparkSession, "manifest-nodes")
    nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).write.parquet(path)
    lines = spark.read.schema(nodes.schema).parquet(path)
    lines = lines.select("*", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("line"))
    files = lines.groupBy("tree", "file").agg(F.min("line").alias("first"), F.count("*").alias("held"), F.min(F.struct(*order)).alias("lowest"))
    tree = Window.partitionBy("tree")
    earlier = F.sum("held").over(tree.orderBy("lowest", "file").rowsBetween(Window.unboundedPreceding, -1))
    files = files.select("tree", "file", (F.coalesce(earlier, F.lit(0)) - F.col("first")).alias("shift"), F.sum("held").over(tree).alias("n"))
    largest = files.agg(F.max("n")).first()[0] or 0
    numbered = lines.join(files, ["tree", "file"]).withColumn("position", F.col("line") + F.col("shift"))
    return numbered.select("tree", "n", "position", "digest", "item"), largest


def _blocks(nodes: DataFrame) -> DataFrame:
    """Gather each aligned block of nodes in one row: their items in order, and
    the levels ``l0`` (the nodes) to ``l4`` above them.  Levels above the
    tree's root are null.  ``digest`` is the block's highest node."""
    held = F.sort_array(F.collect_list(F.struct("position", "digest", "item")))
    rows = nodes.groupBy("tree", "n", F.floor(F.col("position") / BLOCK).alias("block")).agg(held.alias("held"))
    rows = rows.withColumn("l0", F.array_join("held.digest", "").cast("binary")).withColumn("held", F.col("held.item"))
    run = FANOUT * DIGITS
    for k in range(LEVELS):
        parents = f"transform(sequence(0, (octet_length(l{k}) - 1) div {run}), i -> sha2(substring(l{k}, int(i * {run} + 1), {run}), 256))"
        rows = rows.withColumn(f"l{k + 1}", F.expr(f"if(n > {FANOUT**k}, binary(array_join({parents}, '')), null)"))
    return rows.withColumn("digest", F.expr(f"string(coalesce({', '.join(f'l{k}' for k in range(LEVELS, -1, -1))}))"))


def _siblings(k: int) -> str:
    """SQL for the digests left and right of node ``i`` of a block on level
    ``k``, within its run; null above the tree's root."""
    node = f"(i div {FANOUT**k})"
    left = f"substring(l{k}, int(({node} - {node} % {FANOUT}) * {DIGITS} + 1), int({node} % {FANOUT} * {DIGITS}))"
    right = f"substring(l{k}, int(({node} + 1) * {DIGITS} + 1), int(({FANOUT - 1} - {node} % {FANOUT}) * {DIGITS}))"
    return f"if(l{k + 1} is null, null, named_struct('left', string({left}), 'right', string({right})))"


def _paths(nodes: DataFrame, largest: int, finish) -> DataFrame:
    """Every node's ``item`` with the siblings on its ``path`` to the root.
    ``finish`` turns the trees' roots (``tree``, ``digest``) into the rows that
    the paths end in: ``tree``, ``block`` 0, ``path``, ``subroot``, ``root``."""
    spark, folder = nodes.sparkSession, fresh_path(nodes.sparkSession, "manifest-blocks")
    blocks = _blocks(nodes)
    blocks.write.parquet(folder)
    blocks = spark.read.schema(blocks.schema).parquet(folder)
    if largest > BLOCK:
        tops = blocks.select("tree", F.ceil(F.col("n") / BLOCK).alias("n"), F.col("block").alias("position"), "digest", F.lit(0).alias("item"))
        above = _paths(tops, -(-largest // BLOCK), finish).withColumnRenamed("position", "block").drop("item")
    else:
        above = finish(blocks.select("tree", "digest"))
    path = f"concat(filter(array({', '.join(_siblings(k) for k in range(LEVELS))}), x -> x is not null), path)"
    each = f"inline(transform(held, (item, i) -> named_struct('position', block * {BLOCK} + i, 'item', item, 'path', {path})))"
    return blocks.drop("digest").join(above, ["tree", "block"]).select("tree", "subroot", "root", F.expr(each))


def _whole(roots: DataFrame) -> DataFrame:
    """End the paths at the root of a single tree."""
    none = F.expr("cast(array() as array<struct<left:string,right:string>>)")
    return roots.select("tree", F.lit(0).cast("long").alias("block"), none.alias("path"), F.col("digest").alias("subroot"), F.col("digest").alias("root"))


def _joined(roots: DataFrame) -> DataFrame:
    """Continue the paths through the tree above all parts."""
    nodes = roots.select(F.lit("").alias("tree"), "digest", F.struct("tree", "digest").alias("item"))
    paths = _paths(*_numbered(nodes, ["item"]), _whole)
    return paths.select("item.tree", F.lit(0).cast("long").alias("block"), "path", F.col("item.digest").alias("subroot"), "root")


def prove(rows: DataFrame, digest: str = "leaf", part: str = "lang", order: str = "doc_id") -> DataFrame:
    """Add to each row the root of its part (``subroot``), the root of all
    parts (``root``) and its ``path``: for every level up to the root, the
    concatenated digests to the left and right within a run of eight.

    Rows are leaves by their ``digest`` column, in ascending ``order`` within
    their part; parts are ordered by name.  A null part is a part of its own
    and comes first, as do rows of null order.  Rows of equal order are placed by their digest;
    repeated rows each have their own leaf.  An empty table gives no rows.
    Columns of ``rows`` named like a result are replaced.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(part).cast("string")), F.lit(""))
    nodes = rows.select(tree.alias("tree"), F.col(order).alias("place"), F.col(digest).alias("digest"), F.struct("*").alias("item"))
    paths = _paths(*_numbered(nodes, ["place", "digest"]), _joined)
    return paths.select(*[F.col("item")[c].alias(c) for c in rows.columns if c not in RESULTS], *RESULTS)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to along a path."""
    return F.aggregate(path, leaf, lambda node, level: F.sha2(F.concat(level["left"], node, level["right"]), 256))


def path_digest(path: Column) -> Column:
    """One hash of all the siblings on a path, from the leaf's up."""
    return F.sha2(F.array_join(F.transform(path, lambda level: F.concat(level["left"], level["right"])), ""), 256)


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of the documents in ``folder``, tried on altered texts.

    A third of the documents, chosen by a checksum of their id, are checked
    with their text in lower case, the rest as they are.  ``verified`` says
    whether the checked text leads to the root; it fails exactly where the text
    changed.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    names = ["doc_id", "source", "lang", "n_chars"]
    fields = [F.col(name) for name in names]
    altered = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, row_digest(*fields, F.translate("text", UPPER, LOWER)))
    leaves = docs.select("doc_id", "lang", row_digest(*fields, F.col("text")).alias("leaf"), altered.alias("altered"))
    proofs = prove(leaves).withColumn("folded_root", fold(F.coalesce("altered", "leaf"), F.col("path")))
    results = ["doc_id", "leaf", "subroot", "root", path_digest(F.col("path")).alias("proof_sha256"), "folded_root"]
    return proofs.select(*results, (F.col("folded_root") == F.col("root")).alias("verified"))
