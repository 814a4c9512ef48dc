"""Benchmark passages in documents, found by a prefix-filtered join of shingles.

A passage is a window of 13 consecutive words of a benchmark item, or the whole
item if it is shorter.  A document that contains a window contains all of its
five-word shingles, so it is enough to join each window's rarest shingle.  The
shingle's place in the window then fixes where the window must begin, and the
words there are compared one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.session import cut_lineage

WINDOW_WORDS = 13
SHINGLE_WORDS = 5
BITMAP_WORDS = 1 << 16
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """The text's runs of digits, letters a-z and non-ASCII characters, with
    A-Z as a-z; an empty array for null."""
    spaced = F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", " ")
    return F.array_remove(F.split(F.translate(spaced, UPPER, LOWER), " "), "")


def _windows(benchmark: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``item, window`` (an array of words) for every window of every item."""
    items = benchmark.select(F.col(id_col).cast("string").alias("item"), words(F.col(text_col)).alias("w")).where("size(w) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("w") - (WINDOW_WORDS - 1)))
    return items.select("item", "w", F.explode(starts).alias("at")).select("item", F.slice("w", F.col("at"), WINDOW_WORDS).alias("window"))


def _bitmap(shingles: DataFrame) -> str:
    """A bitmap of shingle hashes as the text of a JSON array; its size does
    not depend on the number of shingles."""
    slot = F.col("shingle").bitwiseAND(F.lit(64 * BITMAP_WORDS - 1))
    cells = shingles.select((F.shiftright(slot, 6)).cast("int").alias("cell"), F.expr("shiftleft(1L, cast(shingle & 63 as int))").alias("bit"))
    bits = dict(cells.groupBy("cell").agg(F.bit_or("bit")).collect())
    return "[" + ",".join(str(bits.get(i, 0)) for i in range(BITMAP_WORDS)) + "]"


def _spots(size: int, bitmap: str) -> Column:
    """Places in the word array ``w`` whose shingle of ``size`` words is
    probably one of the benchmark's, each with the words that a window over it
    could cover."""
    around = WINDOW_WORDS - size if size == SHINGLE_WORDS else 0
    following = ", ".join(f"get(w, i + {k})" for k in range(1, size))
    hashed = f"transform(w, (x, i) -> xxhash64(x{', ' + following if following else ''}))"
    known = f"getbit(get(from_json('{bitmap}', 'array<bigint>'), cast(shiftright(h & {64 * BITMAP_WORDS - 1}L, 6) as int)), cast(h & 63 as int)) = 1"
    places = f"filter(transform({hashed}, (h, i) -> if(i <= size(w) - {size} and {known}, named_struct('at', i, 'shingle', h), null)), s -> s is not null)"
    first = f"greatest(s.at - {around}, 0)"
    return F.expr(
        f"transform({places}, s -> named_struct('at', s.at, 'size', {size}, 'shingle', s.shingle, 'first', {first},"
        f" 'near', slice(w, {first} + 1, s.at + {size + around} - {first})))"
    )


def contamination(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """Find the benchmark items whose passages occur in each document.

    Returns one row per row of ``docs``: the id, ``n_words``, ``n_hit`` (words
    inside a passage), ``items`` (sorted ids of the items found, as text) and
    ``contaminated`` (at least one word in twenty is hit).  A null or wordless
    text has no words and no hits.  Each row is searched on its own, whether
    its id is unique or not.  An item without text has no passages; one
    without an id marks words but is not listed.  Other columns are ignored.
    """
    windows = cut_lineage(_windows(benchmark, item_col, item_text_col).withColumn("key", F.xxhash64("window")), "windows")
    distinct = windows.select("key", "window").distinct()
    step = F.least(F.size("window"), F.lit(SHINGLE_WORDS))
    parts = distinct.select("key", "window", step.alias("size"), F.explode(F.sequence(F.lit(0), F.size("window") - step)).alias("offset"))
    parts = parts.withColumn("shingle", F.expr("xxhash64(window[offset])"))
    for size in range(2, SHINGLE_WORDS + 1):
        cells = ", ".join(f"get(window, offset + {k})" for k in range(size))
        parts = parts.withColumn("shingle", F.when(F.col("size") == size, F.expr(f"xxhash64({cells})")).otherwise(F.col("shingle")))
    parts = cut_lineage(parts, "shingles")

    sizes = sorted(r[0] for r in parts.select("size").distinct().collect())
    texts = docs.select(F.col(id_col).alias("id"), words(F.col(text_col)).alias("w"))
    found = F.flatten(F.array(*[_spots(n, _bitmap(parts.where(F.col("size") == n))) for n in sizes])) if sizes else None
    spots = "array<struct<at:int,size:int,shingle:bigint,first:int,near:array<string>>>"
    kept = F.lit(None).cast(spots) if found is None else found.cast(spots)
    row = F.monotonically_increasing_id().alias("row")
    scanned = cut_lineage(texts.select(row, "id", F.size("w").cast("long").alias("n_words"), kept.alias("spots")), "spots")

    seen = scanned.select("row", F.explode("spots").alias("s")).select("row", "s.*")
    counts = seen.groupBy("size", "shingle").agg(F.count("*").alias("n"))
    rarest = parts.join(counts, ["size", "shingle"]).groupBy("key").agg(
        F.min_by(F.struct("size", "shingle", "offset", "window"), F.struct("n", "shingle", "offset")).alias("p")
    )
    start = F.col("at") - F.col("offset")
    inside = (start >= F.col("first")) & (F.size("near") >= start - F.col("first") + F.size("window"))
    same = F.expr("slice(near, at - offset - first + 1, size(window)) = window")
    hits = seen.join(rarest.select("key", "p.*"), ["size", "shingle"]).where(F.when(inside, same).otherwise(False))
    hits = cut_lineage(hits.select("row", "key", start.alias("start"), F.size("window").alias("length")), "hits")

    covered = hits.groupBy("row").agg(F.sort_array(F.collect_set(F.struct("start", "length"))).alias("s"))
    covered = covered.select(
        "row",
        F.expr(
            "aggregate(s, named_struct('n', 0L, 'stop', 0), (a, x) -> named_struct("
            "'n', a.n + greatest(0, x.start + x.length - greatest(a.stop, x.start)), 'stop', greatest(a.stop, x.start + x.length)), a -> a.n)"
        ).alias("n_hit"),
    )
    named = hits.select("row", "key").distinct().join(windows.select("key", "item").distinct(), "key")
    named = named.groupBy("row").agg(F.sort_array(F.collect_set("item")).alias("items"))
    out = scanned.select("row", "id", "n_words").join(covered.join(named, "row", "left"), "row", "left")
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return out.select(
        F.col("id").alias(id_col),
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"),
    )


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items found in every document of ``folder``, with a digest
    of their ids."""
    docs, benchmark = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    found = contamination(docs, benchmark)
    digest = F.sha2(F.array_join("items", ",").cast("binary"), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), digest.alias("items_sha256"), "contaminated")
