"""Token counts that follow edits without encoding a text again.

A text is cut into leaves of some hundred characters, always before a single
space between two words, where every tokenizer that splits at words starts a
new piece.  The tokens of a text are then the tokens of its leaves, and a tree
of sums over the leaves is kept with the document.  An edit re-encodes only the
leaves it touches, and a neighbour where the edit reaches the cut between them,
and updates the sums above them.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LEAF_CHARS = 512
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TREE = "struct<lengths:array<int>,sums:array<int>>"
_TREE = pa.struct([("lengths", pa.list_(pa.int32())), ("sums", pa.list_(pa.int32()))])
_CUT = re.compile(r"(?<=[^\W\d_]) (?=[^\W\d_])")


# The pattern tries every end of a run of white space, and fails on very long ones.
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")


@lru_cache(maxsize=4)
def _encoding(ranks: bytes, pattern: str = PATTERN) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("counts", pat_str=pattern, mergeable_ranks={base64.b64decode(t): int(n) for t, n in pairs}, special_tokens={})


def counter(ranks: bytes):
    """A function that counts the tokens of a text.

    A long run of white space is encoded on its own.  Its last character stays
    with the word that follows, as the pattern would have it.
    """
    encode, whole = _encoding(ranks).encode_ordinary, _encoding(ranks, r"[\s\S]+").encode_ordinary

    def count(text: str) -> int:
        total, start = 0, 0
        for run in LONG_SPACE.finditer(text):
            end = run.end() - (run.end() < len(text))
            total += len(encode(text[start : run.start()])) + len(whole(text[run.start() : end]))
            start = end
        return total + len(encode(text[start:]))

    return count


def cut(text: str) -> list[str]:
    """The text's leaves.  A stretch without a safe cut stays in one leaf."""
    leaves, start = [], 0
    while len(text) - start > LEAF_CHARS:
        found = _CUT.search(text, start + LEAF_CHARS)
        if not found:
            break
        leaves.append(text[start : found.start()])
        start = found.start()
    return [*leaves, text[start:]] if start < len(text) else leaves


def build(counts: list[int]) -> list[int]:
    """Sums over pairs, pairs of pairs and so on as a heap: entry 1 is the
    total, the children of entry i are 2i and 2i + 1, entry 0 is the number of
    leaves."""
    n = len(counts)
    sums = [0] * n + counts
    for i in range(n - 1, 0, -1):
        sums[i] = sums[2 * i] + sums[2 * i + 1]
    return [n, *sums[1:]]


def edited(text: str, lengths: list[int], sums: list[int], edits: list[tuple[int, int, str]], count) -> tuple[str, list[int], list[int], int]:
    """Apply edits ``(start, stop, replacement)``, sorted and not overlapping,
    and return the new text, its leaf lengths and sums, and the number of
    characters encoded.  ``count`` gives the tokens of a leaf."""
    n = sums[0]
    if not n:
        pieces = cut("".join(new for _, _, new in edits))
        return "".join(pieces), [len(p) for p in pieces], build([count(p) for p in pieces]), sum(map(len, pieces))
    old_counts, bounds = sums[n:], [0]
    for length in lengths:
        bounds.append(bounds[-1] + length)
    out, new_lengths, new_counts, changed, encoded, same_shape = [], [], [], [], 0, True
    leaf, at = 0, 0
    while leaf < n:
        while at < len(edits) and edits[at][1] < bounds[leaf] - 1:
            at += 1
        if at == len(edits) or edits[at][0] > bounds[leaf + 1] + 1:
            out.append(text[bounds[leaf] : bounds[leaf + 1]])
            new_lengths.append(lengths[leaf])
            new_counts.append(old_counts[leaf])
            leaf += 1
            continue
        first, last, position, region = leaf, leaf + 1, bounds[leaf], []
        while at < len(edits) and edits[at][0] <= bounds[last] + 1:
            start, stop, new = edits[at]
            while last < n and stop >= bounds[last] - 1:
                last += 1
            region += [text[position:start], new]
            position, at = stop, at + 1
        region.append(text[position : bounds[last]])
        pieces = cut("".join(region))
        same_shape &= len(pieces) == last - first
        changed += range(len(new_lengths), len(new_lengths) + len(pieces))
        for piece in pieces:
            out.append(piece)
            new_lengths.append(len(piece))
            new_counts.append(count(piece))
            encoded += len(piece)
        leaf = last
    if not same_shape:
        return "".join(out), new_lengths, build(new_counts), encoded
    sums = list(sums)
    for i in changed:
        place, more = n + i, new_counts[i] - old_counts[i]
        while place:
            sums[place] += more
            place //= 2
    return "".join(out), new_lengths, sums, encoded


def load_ranks(path: str | None = None) -> bytes:
    """The tokenizer's rank file, read where the job is started, so executors
    need no copy.  The default is ``byte_bpe_50k.tiktoken`` in the folder that
    the environment variable ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def grow(text: str, count) -> tuple[list[int], list[int]]:
    """The tree of a text: leaf lengths, and sums of their tokens."""
    leaves = cut(text)
    return [len(leaf) for leaf in leaves], build([count(leaf) for leaf in leaves])


def total(sums: list[int]) -> int:
    """The number of tokens that a tree counts."""
    return sums[1] if len(sums) > 1 else 0


def repeated_lines(text: str) -> list[tuple[int, int, str]]:
    """Edits that take out each line equal to an earlier one of the text, with
    its line break.  Blank lines stay."""
    seen, edits, start = set(), [], 0
    for line in text.split("\n"):
        if line in seen:
            edits.append((start - 1, start + len(line), ""))
        elif line.strip():
            seen.add(line)
        start += len(line) + 1
    return edits


def token_trees(docs: DataFrame, ranks: bytes, text_col: str = "text") -> DataFrame:
    """``docs`` with the ``tree`` of each text, to be stored beside it.  Null
    and empty texts have no leaves."""

    def trees(texts: pa.Array) -> pa.Array:
        count = counter(ranks)
        rows = [dict(zip(("lengths", "sums"), grow(text or "", count))) for text in texts.to_pylist()]
        return pa.array(rows, _TREE)

    return docs.withColumn("tree", F.arrow_udf(trees, TREE).asNondeterministic()(F.col(text_col).cast("string")))


def edit_texts(docs: DataFrame, edits: Column, ranks: bytes, text_col: str = "text") -> DataFrame:
    """Apply ``edits`` to texts and their stored ``tree``.

    ``edits`` is an array of ``struct<start:int,stop:int,new:string>`` in code
    points, sorted and not overlapping.  The text and ``tree`` are replaced,
    and ``encoded`` says how many characters had to be encoded.  Null edits
    change nothing; a null text is edited as an empty one.
    """

    def change(texts: pa.Array, trees: pa.Array, changes: pa.Array) -> pa.Array:
        count, rows = counter(ranks), []
        for text, tree, edits in zip(texts.to_pylist(), trees.to_pylist(), changes.to_pylist()):
            encoded = 0
            if edits:
                places = [(e["start"], e["stop"], e["new"] or "") for e in edits]
                text, lengths, sums, encoded = edited(text or "", tree["lengths"], tree["sums"], places, count)
                tree = {"lengths": lengths, "sums": sums}
            rows.append({"text": text, "tree": tree, "encoded": encoded})
        return pa.array(rows, pa.struct([("text", pa.string()), ("tree", _TREE), ("encoded", pa.int64())]))

    udf = F.arrow_udf(change, f"struct<text:string,tree:{TREE},encoded:bigint>").asNondeterministic()
    done = docs.withColumn("_edited", udf(F.col(text_col).cast("string"), "tree", edits))
    return done.withColumns({text_col: F.col("_edited.text"), "tree": F.col("_edited.tree"), "encoded": F.col("_edited.encoded")}).drop("_edited")


def count_after_cleaning(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Count each text's tokens, take out its repeated lines and count again by
    updating the tree, all in one pass over the text.

    Returns the id, ``n_tokens``, ``n_edits``, ``n_tokens_after`` and
    ``n_encoded`` (characters encoded for the second count), one row per row of
    ``docs``.  Null and empty texts have no tokens; other columns are ignored.
    """

    def measure(texts: pa.Array) -> pa.Array:
        count, rows = counter(ranks), []
        for text in texts:
            text = text.as_py() or ""
            lengths, sums = grow(text, count)
            edits, after, encoded = repeated_lines(text), sums, 0
            if edits:
                _, _, after, encoded = edited(text, lengths, sums, edits, count)
            rows.append((total(sums), len(edits), total(after), encoded))
        columns = zip(*rows) if rows else [()] * 4
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["n_tokens", "n_edits", "n_tokens_after", "n_encoded"])

    counts = F.arrow_udf(measure, "n_tokens bigint, n_edits bigint, n_tokens_after bigint, n_encoded bigint").asNondeterministic()
    return docs.select(F.col(id_col), counts(F.col(text_col).cast("string")).alias("counts")).select(id_col, "counts.*")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document in ``folder``, as it is and without its
    repeated lines."""
    return count_after_cleaning(spark.read.parquet(f"{folder}/documents.parquet"), load_ranks())
