"""Judging URLs by rules and, where none applies, by boosted trees on the URL.

The trees learn from the URLs that rules decide.  They see only how a URL is
written: lengths, depth, digits, entropy, parameters, and how often URLs of the
same suffix were blocked.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.session import cut_lineage

FEATURES = ["length", "host_length", "depth", "digits", "hyphens", "labels", "parameters", "entropy", "suffix_blocked"]
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty without ``://``."""
    parts = r"^(?s:.*?)://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, n), F.lit("")) for n in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def matching_rule(rules, host: Column, path: Column) -> Column:
    """Verdict and text of the longest rule that fits, else null.  A rule is a
    host, which also covers its subdomains, and the beginning of a path."""
    out = F.when(F.lit(False), F.struct(F.lit("").alias("verdict"), F.lit("").alias("rule")))
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start)
        out = out.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule")))
    return out


def _measured(pages: DataFrame) -> DataFrame:
    url = F.coalesce("url", F.lit(""))
    n = F.greatest(F.length(url), F.lit(1))
    count = lambda pattern: F.regexp_count(url, F.lit(pattern))
    each = F.transform(F.array_distinct(F.split(url, "")), lambda c: n - F.length(F.replace(url, c, F.lit(""))))
    entropy = F.aggregate(each, F.lit(0.0), lambda a, k: a - F.when(k > 0, k / n * F.log2(k / n)).otherwise(0.0))
    return pages.withColumns(
        {
            "length": F.length(url),
            "host_length": F.length("host"),
            "depth": F.regexp_count("path", F.lit("/[^/]")),
            "digits": count("[0-9]") / n,
            "hyphens": count("-"),
            "labels": F.regexp_count("host", F.lit("[^.]+")),
            "parameters": count("[?&][^=&#]+="),
            "entropy": entropy,
            "suffix": F.regexp_extract("host", r"([^.]*)$", 1),
        }
    )


def judge(pages: DataFrame, rules=RULES, id_col: str = "page_id", url_col: str = "url", sample_rows: int = 20_000) -> DataFrame:
    """Return, per row of ``pages``, the id, ``host``, ``path``, ``rule`` (the
    longest that fits, or null) and ``verdict`` (``allow`` or ``block``).

    Without a rule the trees decide, trained on about ``sample_rows`` of the
    distinct URLs that rules decide, drawn by a hash of the URL.  If these all have one
    verdict it holds for all, and without any the verdict is ``allow``.  Null
    and malformed URLs have an empty host and path and are judged likewise.
    """
    host, path = split_url(F.col(url_col).cast("string"))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), host.alias("host"), path.alias("path"))
    rows = cut_lineage(_measured(rows.withColumn("match", matching_rule(rules, F.col("host"), F.col("path")))), "urls")
    blocked = (F.col("match.verdict") == "block").cast("double")
    ruled = rows.where("match is not null").withColumn("label", blocked)
    suffixes = ruled.groupBy("suffix").agg(((F.sum("label") + 1) / (F.count("*") + 2)).alias("suffix_blocked"))
    verdicts = {r["label"] for r in ruled.select("label").distinct().collect()}
    out = [F.col("id").alias(id_col), "host", "path", F.col("match.rule").alias("rule")]
    if len(verdicts) < 2:
        only = "block" if 1.0 in verdicts else "allow"
        return rows.select(*out, F.coalesce("match.verdict", F.lit(only)).alias("verdict"))

    known = rows.join(suffixes, "suffix", "left").fillna(0.5, ["suffix_blocked"])
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(known)
    share = min(1.0, sample_rows / ruled.select("url").distinct().count())
    drawn = F.pmod(F.xxhash64("url"), F.lit(1 << 20)) < share * (1 << 20)
    distinct = vectors.where(F.col("match").isNotNull() & drawn).dropDuplicates(["url"]).sortWithinPartitions("url")
    sample = cut_lineage(distinct.select(blocked.alias("label"), "features"), "sample")
    trees = GBTClassifier(maxIter=8, maxDepth=3, seed=7, cacheNodeIds=False).fit(sample.coalesce(4))
    judged = trees.transform(vectors)
    learned = F.when(vector_to_array("probability")[1] >= 0.5, "block").otherwise("allow")
    return judged.select(*out, F.coalesce("match.verdict", learned).alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page in ``folder``."""
    return judge(spark.read.parquet(f"{folder}/pages.parquet"))
