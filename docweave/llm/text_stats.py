"""Counts over whole texts as column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]"
GAP = r"[\x20\x09-\x0D]+"
WINDOW_WORDS = 5


def pieces(text: Column, pattern: str, group: int = 0) -> tuple[Column, Column]:
    """The matches of a pattern (or one of its groups), and the text before,
    between and after the matches."""
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), F.split(text, pattern, -1)


def with_repetition(docs: DataFrame, text: str) -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_dup_lines`` (lines that hold a word
    and equal an earlier line) and ``n_repeat_words`` (words inside any window
    of five words that occurs twice or more) for the text column.

    Each step is a column of its own, because the functions applied to every
    element would otherwise compute it anew for each.
    """
    following = ", ".join(f"get(w, i + {k})" for k in range(1, WINDOW_WORDS))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))
    near = "get(s, k - 1).h <=> x.h or get(s, k + 1).h <=> x.h"
    rows = docs.withColumn("w", F.array_remove(F.split(text, GAP), "")).withColumn("lines", lines)
    rows = rows.withColumn("h", F.expr(f"slice(transform(w, (x, i) -> xxhash64(x, {following})), 1, greatest(0, size(w) - {WINDOW_WORDS - 1}))"))
    repeats = F.size(F.array_distinct("h")) < F.size("h")
    rows = rows.withColumn("s", F.when(repeats, F.expr("sort_array(transform(h, (x, i) -> named_struct('h', x, 'i', i)))")))
    rows = rows.withColumn("p", F.expr(f"sort_array(filter(transform(s, (x, k) -> if({near}, x.i, null)), i -> i is not null))"))
    steps = f"transform(p, (x, k) -> least({WINDOW_WORDS}, coalesce(get(p, k + 1) - x, {WINDOW_WORDS})))"
    rows = rows.withColumn("n_repeat_words", F.coalesce(F.expr(f"aggregate({steps}, 0L, (a, x) -> a + x)"), F.lit(0).cast("long")))
    rows = rows.withColumn("n_words", F.size("w").cast("long")).withColumn("word_chars", F.length(F.array_join("w", "")).cast("long"))
    rows = rows.withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"))
    return rows.drop("w", "lines", "h", "s", "p")
