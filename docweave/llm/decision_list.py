"""Quality rules learned from labelled documents as a decision list.

Sequential covering: a rule for bad documents grows by one threshold at a time
on two thirds of the labelled documents, loses the thresholds that do not hold
up on the other third, and takes the documents it covers out of the next rule's
sight.  The rules end up as one ordered CASE expression.  Every step counts
documents per feature and threshold in Spark; only those counts are looked at.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.llm.text_stats import with_repetition
from docweave.session import cut_lineage

STEPS = 16


@dataclass(frozen=True)
class Threshold:
    """``feature >= value``, or ``feature < value`` if not ``above``."""

    feature: str
    above: bool
    value: float

    def column(self) -> Column:
        return F.col(self.feature) >= self.value if self.above else F.col(self.feature) < self.value


def _all(rule: list[Threshold]) -> Column:
    out = F.lit(True)
    for threshold in rule:
        out = out & threshold.column()
    return out


def _grow(rows: DataFrame, features: list[str], cuts: dict[str, list[float]], longest: int) -> list[Threshold]:
    """Add the threshold of the largest information gain until only bad
    documents are covered or nothing is gained."""
    rule: list[Threshold] = []
    while len(rule) < longest:
        binned = [F.struct(F.lit(f).alias("f"), sum(((F.col(f) >= c).cast("int") for c in cuts[f]), F.lit(0)).alias("bin")) for f in features]
        counted = rows.where(_all(rule)).select("bad", F.inline(F.array(*binned))).groupBy("f", "bin")
        cells = {(r["f"], r["bin"]): (r["bad"], r["n"] - r["bad"]) for r in counted.agg(F.sum("bad").alias("bad"), F.count("*").alias("n")).collect()}
        total = [sum(n[k] for (f, _), n in cells.items() if f == features[0]) for k in (0, 1)]
        best, most = None, 0.0
        for f in features:
            for i, cut in enumerate(cuts[f]):
                upper = [sum(cells.get((f, b), (0, 0))[k] for b in range(i + 1, len(cuts[f]) + 1)) for k in (0, 1)]
                for above, (bad, good) in ((True, upper), (False, [t - u for t, u in zip(total, upper)])):
                    gain = bad * (log2(bad / (bad + good)) - log2(total[0] / sum(total))) if bad else 0.0
                    if gain > most + 1e-9:
                        best, most = Threshold(f, above, cut), gain
        if best is None:
            break
        rule.append(best)
    return rule


def _prune(rows: DataFrame, rule: list[Threshold]) -> tuple[list[Threshold], float]:
    """The beginning of the rule that tells bad from good best on other
    documents, and its share of bad documents there."""
    counts = []
    for n in range(1, len(rule) + 1):
        covered = _all(rule[:n]).cast("int")
        counts += [F.sum(covered * F.col("bad")).alias(f"bad{n}"), F.sum(covered).alias(f"all{n}")]
    found = rows.agg(*counts).first()
    worth = [((2 * (found[f"bad{n}"] or 0) - (found[f"all{n}"] or 0)) / ((found[f"all{n}"] or 0) + 2), n) for n in range(1, len(rule) + 1)]
    _, best = max(worth, key=lambda w: (w[0], -w[1]))
    return rule[:best], ((found[f"bad{best}"] or 0) + 1) / ((found[f"all{best}"] or 0) + 2)


def learn(labelled: DataFrame, features: list[str], most_rules: int = 6, longest: int = 3, least_precision: float = 0.8) -> list[list[Threshold]]:
    """Learn rules for the rows whose column ``bad`` is 1, from numeric
    features without nulls.  Rows with another ``bad`` than 0 or 1 teach
    nothing; without bad rows there are no rules.  Candidate thresholds are
    sixteen quantiles of each feature among the bad rows and among the good."""
    part = F.pmod(F.xxhash64(*features), F.lit(3))
    rows = cut_lineage(labelled.where("bad in (0, 1)").select("bad", *features, part.alias("part")), "labelled")
    shares = [i / STEPS for i in range(1, STEPS)]
    marks = rows.groupBy("bad").agg(*[F.percentile_approx(f, shares).alias(f) for f in features]).collect()
    cuts = {f: sorted({c for r in marks for c in r[f]}) for f in features}
    rules: list[list[Threshold]] = []
    while len(rules) < most_rules:
        rule = _grow(rows.where("part > 0"), features, cuts, longest)
        if not rule:
            break
        rule, precision = _prune(rows.where("part = 0"), rule)
        if precision < least_precision:
            break
        rules.append(rule)
        rows = rows.where(~_all(rule))
    return rules


def kept(rules: list[list[Threshold]]) -> Column:
    """The decision list as an ordered conditional expression: false for the
    first rule that fits, true if none does."""
    out = F.when(F.lit(False), False)
    for rule in rules:
        out = out.when(_all(rule), False)
    return out.otherwise(True)


FEATURES = ["symbols", "capitals", "marks", "word_length", "dup_lines", "repeats", "stops"]


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Count words, symbols and repetition in every text, and add the features
    that rules are made of, each relative to the number of words.  A null text
    counts as empty; the id may be null or repeated; other columns are left
    out."""
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    count = lambda pattern: F.regexp_count("text", F.lit(pattern)).cast("long")
    rows = with_repetition(rows, "text").withColumn("n_symbols", count("[#*$%&|<>]"))
    rows = rows.withColumn("capitals", count("[A-Z]")).withColumn("marks", count("[!?]")).withColumn("stops", count("[.]")).drop("text")
    words = F.greatest("n_words", F.lit(1))
    named = {"symbols": "n_symbols", "word_length": "word_chars", "dup_lines": "n_dup_lines", "repeats": "n_repeat_words"}
    return rows.withColumns({f: F.col(named.get(f, f)) / words for f in FEATURES}).withColumnRenamed("id", id_col)


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document in ``folder``: too short or repetitive ones fail,
    and the rules learned from the labelled documents judge the rest."""
    measured = cut_lineage(measure(spark.read.parquet(f"{folder}/documents.parquet")), "measured")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", (1 - F.col("quality")).alias("bad"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    rules = learn(measured.where(~failed).join(labels, "doc_id"), FEATURES)
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return measured.select("doc_id", *counts, failed.alias("base_failed"), (~failed & kept(rules)).alias("kept"))
