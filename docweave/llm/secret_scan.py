"""Secrets in texts: known forms, and other strings that look random.

Known forms are assignments to names like ``password``, access keys and long
hexadecimal runs.  Any other long token that mixes digits, capitals or small letters is tested for
randomness in the encoding it seems to use: are its characters equally
frequent, do they switch between the halves of the alphabet as often as they
should, and are neighbours unrelated?  Ordinary identifiers fail one of these.
Among tokens of similar length, the threshold is set so that at most a given
share of those dismissed as ordinary is expected to be random after all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from docweave.session import cut_lineage

#: Kind, pattern, the group whose length counts and its least length.
KNOWN = (
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
TOKEN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{20,}={0,2}(?![A-Za-z0-9+/_=-])"
#: Any token with a known form in it, or, in the last group, a long one without.
FREE_TOKEN = (
    rf"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]*?(?:{KNOWN[0][1]}|AKIA[A-Z0-9]{{16,}}|{KNOWN[2][1]})[A-Za-z0-9+/_=-]*|({TOKEN})"
)
BLOCK = 512

#: Characters of each encoding in the order of their values.
ALPHABETS = {
    "hex": "0123456789abcdef",
    "HEX": "0123456789ABCDEF",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base62": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "base64url": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
}
LEVELS = 40


def _let(value: Column, use) -> Column:
    """``use(value)``, with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _matches(pattern: str, group: int, least: int, hint: str | None = None) -> Column:
    """Matches of a pattern in the column ``text`` whose ``group`` has at least
    ``least`` characters: ``start`` and ``stop`` in code points, and the group
    (``part``).

    Where a match begins follows from the lengths of the matches and of the
    texts between them.  They are added up in blocks of 512 matches, because a
    running sum copies what it has so far at every step.  Texts that do not
    match ``hint``, a cheaper pattern, are not searched.
    """
    found, parts = (F.regexp_extract_all("text", F.lit(pattern), F.lit(g)) for g in (0, group))
    pairs = F.arrays_zip(F.split("text", pattern, -1).alias("gap"), found.alias("match"), parts.alias("part"))
    sized = F.transform(pairs, lambda x: F.struct(F.length(x["gap"]).alias("gap"), F.coalesce(F.length(x["match"]), F.lit(0)).alias("size"), x["part"].alias("part")))
    empty = F.expr("named_struct('at', 0, 'spans', cast(array() as array<struct<start:int,stop:int,part:string>>))")

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + x["gap"]
        span = F.struct(start.alias("start"), (start + x["size"]).alias("stop"), x["part"].alias("part"))
        return F.struct((start + x["size"]).alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    def moved(blocks: Column, before: Column) -> Column:
        shift = lambda s, by: F.struct((s["start"] + by).alias("start"), (s["stop"] + by).alias("stop"), s["part"].alias("part"))
        long = lambda spans: F.filter(spans, lambda s: F.length(s["part"]) >= least)
        return F.flatten(F.transform(blocks, lambda b, i: F.transform(long(b["spans"]), lambda s: shift(s, before[i]))))

    numbers = lambda parts: F.sequence(F.lit(0), F.floor((F.size(parts) - 1) / BLOCK).cast("int"))
    blocks = _let(sized, lambda parts: F.transform(numbers(parts), lambda b: F.aggregate(F.slice(parts, b * BLOCK + 1, BLOCK), empty, step)))
    before = lambda blocks: F.aggregate(blocks, F.array(F.lit(0)), lambda at, b: F.concat(at, F.array(F.element_at(at, -1) + b["at"])))
    spans = _let(blocks, lambda blocks: _let(before(blocks), lambda at: moved(blocks, at)))
    return F.when(F.col("text").rlike(hint or pattern), spans).otherwise(F.expr("cast(array() as array<struct<start:int,stop:int,part:string>>)"))


def _spans(kind: str, pattern: str, group: int, least: int) -> Column:
    """Spans of one known kind in the column ``text``."""
    return F.transform(_matches(pattern, group, least), lambda s: F.struct(s["start"].alias("start"), s["stop"].alias("stop"), F.lit(kind).alias("kind")))


def _tail(z: Column) -> Column:
    """The chance that a standard normal value exceeds ``z``, within 0.0002."""
    return 1 / (1 + F.exp(F.least(F.greatest(1.5976 * z + 0.070565 * F.pow(z, F.lit(3.0)), F.lit(-300.0)), F.lit(300.0))))


def randomness(tokens: DataFrame) -> DataFrame:
    """Add ``encoding`` and ``p`` to a table with the column ``token``: how
    likely a random string in that encoding is at least as irregular.

    ``p`` is the least of three p-values, times three: chi-squared on character
    counts (normal approximation by cube roots), runs above and below the
    middle of the alphabet, and correlation of neighbouring characters.
    """
    body = F.regexp_replace("token", "=+$", "")
    encoding = F.when(F.lit(False), "")
    for name, pattern in (("hex", "[0-9a-f]+"), ("HEX", "[0-9A-F]+"), ("base32", "[A-Z2-7]+"), ("base62", "[0-9A-Za-z]+"), ("base64", "[0-9A-Za-z+/]+")):
        encoding = encoding.when(body.rlike(f"^{pattern}$"), name)
    rows = tokens.withColumn("encoding", encoding.otherwise("base64url"))
    alphabet, size = F.lit(None).cast("string"), F.lit(None).cast("int")
    for name, characters in ALPHABETS.items():
        alphabet = F.when(F.col("encoding") == name, characters).otherwise(alphabet)
        size = F.when(F.col("encoding") == name, len(characters)).otherwise(size)
    rows = rows.withColumn("alphabet", alphabet).withColumn("k", size)
    codes = F.transform(F.split(body, ""), lambda c: F.call_function("locate", c, F.col("alphabet")) - 1)
    rows = rows.withColumn("codes", F.filter(codes, lambda c: c >= 0)).withColumn("n", F.size("codes").cast("double"))
    total = lambda values: f"aggregate({values}, cast(0 as double), (a, x) -> a + x)"
    squares = total("transform(array_distinct(codes), c -> power(size(filter(codes, d -> d = c)), 2))")
    rows = rows.withColumn("chi", F.expr(f"k / n * {squares} - n")).withColumn("high", F.expr("size(filter(codes, c -> 2 * c >= k))"))
    rows = rows.withColumn("runs", F.expr("1 + size(filter(transform(codes, (c, i) -> i > 0 and (2 * c >= k) != (2 * codes[greatest(i - 1, 0)] >= k)), x -> x))"))
    rows = rows.withColumn("mean", F.expr(f"{total('codes')} / n"))
    rows = rows.withColumn("spread", F.expr(total("transform(codes, c -> power(c - mean, 2))")))
    rows = rows.withColumn("serial", F.expr(total("transform(codes, (c, i) -> if(i = 0, 0, (c - mean) * (codes[greatest(i - 1, 0)] - mean)))")))

    free = F.col("k") - 1
    uniform = (F.pow(F.col("chi") / free, F.lit(1 / 3)) - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free))
    pairs = 2 * F.col("high") * (F.col("n") - F.col("high"))
    variance = pairs * (pairs - F.col("n")) / (F.col("n") * F.col("n") * (F.col("n") - 1))
    switches = F.when(variance > 0, F.abs(F.col("runs") - 1 - pairs / F.col("n")) / F.sqrt(variance)).otherwise(10.0)
    related = F.when(F.col("spread") > 0, F.abs(F.col("serial") / F.col("spread") + 1 / F.col("n")) * F.sqrt("n")).otherwise(10.0)
    p = F.least(F.lit(1.0), 3 * F.least(_tail(uniform), 2 * _tail(switches), 2 * _tail(related)))
    return rows.withColumn("p", p).select(*tokens.columns, "encoding", "p")


def random_tokens(tokens: DataFrame, rate: float = 0.05) -> DataFrame:
    """The rows of ``tokens`` whose ``token`` passes for random.

    Tokens are dismissed by the step-up rule for false discoveries within their
    range of lengths (20 to 31, 32 to 63, ...).  P-values are counted on a
    scale of forty levels, so this needs a few hundred counts and no sorting of
    tokens.
    """
    level = F.least(F.lit(LEVELS), F.floor(-4 * F.log10(F.greatest("p", F.lit(1e-12))))).cast("int")
    tested = cut_lineage(randomness(tokens).withColumn("level", level).withColumn("range", F.floor(F.log2(F.length("token"))).cast("int")), "tested")
    counts = tested.groupBy("range", "level").agg(F.count("*").alias("n"))
    by_range = Window.partitionBy("range")
    ranked = counts.withColumn("upto", F.sum("n").over(by_range.orderBy(F.desc("level")))).withColumn("all", F.sum("n").over(by_range))
    dismissed = ranked.where(F.pow(F.lit(10.0), -F.col("level") / 4) <= rate * F.col("upto") / F.col("all"))
    bounds = dismissed.groupBy("range").agg(F.min("level").alias("bound"))
    return tested.join(bounds, "range", "left").where("bound is null or level < bound").select(*tokens.columns, "encoding", "p")


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return, per row of ``docs``, the id and two sorted lists of spans
    ``start, stop, kind`` (code points, end exclusive): ``known`` and
    ``spans``, which adds those of kind ``random``.  A random token that
    overlaps a known span is not listed again.  A null text counts as empty.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.monotonically_increasing_id().alias("key"), F.col(id_col).alias("id"), text.alias("text"))
    known = F.concat(*[_spans(*kind) for kind in KNOWN])
    rows = cut_lineage(rows.select("key", "id", known.alias("known"), _matches(FREE_TOKEN, 3, 20, TOKEN).alias("tokens")), "spans")
    tokens = rows.select("key", F.inline("tokens")).withColumnRenamed("part", "token")
    digit, lower, upper = (F.col("token").rlike(p) for p in ("[0-9]", "[a-z]", "[A-Z]"))
    mixed = (digit & (lower | upper)) | (lower & upper)
    random = random_tokens(tokens.where(mixed)).groupBy("key")
    random = random.agg(F.collect_list(F.struct("start", "stop", F.lit("random").alias("kind"))).alias("random"))
    found = rows.join(random, "key", "left")
    every = F.when(F.col("random").isNull(), F.col("known")).otherwise(F.concat("known", "random"))
    return found.select(F.col("id").alias(id_col), _ordered(F.col("known")).alias("known"), _ordered(every).alias("spans"))


def _ordered(spans: Column) -> Column:
    """By start, then by kind in the order of ``KNOWN`` and ``random`` last."""
    order = F.array(*[F.lit(k[0]) for k in KNOWN], F.lit("random"))
    keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.array_position(order, s["kind"]).alias("rank"), s["stop"].alias("stop"), s["kind"].alias("kind")))
    return F.transform(F.sort_array(keyed), lambda s: F.struct(s["start"].alias("start"), s["stop"].alias("stop"), s["kind"].alias("kind")))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets of every document in ``folder``: counts per known kind, a
    digest of the known spans, and all spans as ``kind:start:end``."""
    found = find_secrets(spark.read.parquet(f"{folder}/documents.parquet"))
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
    counts = [F.expr(f"cast(size(filter(known, s -> s.kind = '{kind}')) as long) as n_{kind}") for kind, *_ in KNOWN]
    return found.select("doc_id", *counts, F.sha2(text(F.col("known")).cast("binary"), 256).alias("base_sha256"), text(F.col("spans")).alias("spans"))
