"""Made-up documents for the tests: ordinary, repeated and odd ones."""

from __future__ import annotations

import random

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
ODD_TEXTS = [None, "", " \n\t", "word", "two words", "\x00", "é" * 3000, "same " * 900, "a b c d e f g", "a b c d e f g"]


def sentence(seed: int, words: int = 60) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefghilmnoprstu") for _ in range(draw.randint(2, 9))) for _ in range(words))


def documents(spark, texts, first: int = 0):
    """A documents table whose other columns are partly null and one of which
    is called like a result."""
    rows = [(first + i, t, None if i % 3 else "en", None if i % 4 == 3 else f"s{i % 4}", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)
