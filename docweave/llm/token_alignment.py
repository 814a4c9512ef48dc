"""How the tokens of two tokenizers cover the same texts.

Both tokenizers cut a text into bytes that add up to it.  Where a token of each
ends at the same byte, the text falls into groups of tokens that cover each
other exactly; within a group, tokens whose bytes overlap are linked.  Counting
the links over a corpus shows which token of one vocabulary stands for which of
the other, as needed to carry embeddings or labels across.
"""

from __future__ import annotations

import os
import re
from collections.abc import Sequence
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from docweave.llm.token_trees import LONG_SPACE, PATTERN
from docweave.session import cut_lineage

ALIGNED = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, a array<int>, b array<int>, n array<int>"
FREQUENT = 200_000
KNOWN_GROUPS, PART_CHARS = 200_000, 1 << 18
BATCH_BYTES = 1 << 24
# Both tokenizers start a new token at a single space between two other characters.
_WORD_START = re.compile(r"(?<=\S) (?=\S)")
_SPACE = "▁"


def align(a_ends: Sequence[int], b_ends: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
    """Cut two token sequences, given by the offsets where their tokens end,
    into groups at the offsets where both have an end.  Returns for each side
    where the groups begin, followed by where the last one stops."""
    at_a, at_b = (dict(zip(ends, range(1, len(ends) + 1))) for ends in (a_ends, b_ends))
    common = sorted(at_a.keys() & at_b.keys())
    cuts = (np.fromiter(map(at.__getitem__, common), np.int64, len(common)) for at in (at_a, at_b))
    return tuple(np.concatenate([[0], cut]) for cut in cuts)


def _byte_of() -> dict[str, int]:
    """The byte each character of a byte-level vocabulary stands for: printable
    Latin-1 characters for themselves, characters from 256 on for the rest."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in printable)
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Aligner:
    """Aligns whole texts, long ones part by part.

    Texts are encoded from the ranks of the byte-level vocabulary, which is
    several times faster than its own library and gives the same ids.
    """

    def __init__(self, byte_level: bytes, pieces: bytes):
        self.a = Tokenizer.from_buffer(byte_level)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        byte, ids = _byte_of(), range(self.a.get_vocab_size())
        self.a_bytes = [bytes(byte[c] for c in self.a.id_to_token(i) or "" if c in byte) for i in ids]
        spell = lambda i, piece: bytes([int(piece[3:-1], 16)]) if self.b.is_byte(i) else piece.replace(_SPACE, " ").encode()
        self.b_bytes = [spell(i, self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())]
        self.a_length, self.b_length = (np.array([len(x) for x in side]) for side in (self.a_bytes, self.b_bytes))
        special = self.a.get_added_tokens_decoder()
        ranks = {value: i for i, value in enumerate(self.a_bytes) if i not in special}
        self.ranked = tiktoken.Encoding("texts", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.expand = lru_cache(maxsize=KNOWN_GROUPS)(self._expand)

    def _encode(self, text: str) -> np.ndarray:
        if LONG_SPACE.search(text):
            return np.array(self.a.encode(text, add_special_tokens=False).ids)
        return self.ranked.encode_to_numpy(text, disallowed_special=()).astype(np.int64)

    def _expand(self, a: tuple[int, ...], b: tuple[int, ...]) -> tuple[str, list[int]]:
        """A group as text, and its links: pairs whose bytes overlap."""
        a_ends, b_ends = list(accumulate([len(self.a_bytes[x]) for x in a])), list(accumulate([len(self.b_bytes[x]) for x in b]))
        links, i, j = [], 0, 0
        while i < len(a) and j < len(b):
            links.append((a[i] << 32) + b[j])
            step = a_ends[i] - b_ends[j]
            i, j = i + (step <= 0), j + (step >= 0)
        return "|".join(",".join(map(str, ids)) for ids in (a, b)), links

    def _part(self, text: str) -> tuple[int, int, np.ndarray, np.ndarray] | None:
        """The numbers of tokens, each group as text, and each link."""
        spaced = " " + text
        a_ids, b, whole = self._encode(spaced), self.b.encode(text), spaced.encode()
        a_ends = self.a_length[a_ids].cumsum()
        # Byte-level tokens always spell their text; pieces may spell it in another form.
        if a_ends[-1] != len(whole) or b"".join(map(self.b_bytes.__getitem__, b)) != whole:
            return None
        a, b_ids = a_ids.tolist(), np.array(b)
        i, j = align(a_ends.tolist(), self.b_length[b_ids].cumsum().tolist())
        # Most groups are one token on either side and make one link.
        single = (np.diff(i) == 1) & (np.diff(j) == 1)
        links = (a_ids[i[:-1][single]] << 32) + b_ids[j[:-1][single]]
        distinct, place = np.unique(links, return_inverse=True)
        groups = np.empty(len(i) - 1, object)
        groups[single] = np.array([f"{link >> 32}|{link & 0xFFFFFFFF}" for link in distinct.tolist()], object)[place]
        i, j, more = i.tolist(), j.tolist(), []
        for g in np.flatnonzero(~single).tolist():
            groups[g], found = self.expand(tuple(a[i[g] : i[g + 1]]), tuple(b[j[g] : j[g + 1]]))
            more += found
        return len(a), len(b), groups, np.concatenate([links, np.array(more, np.int64)])

    def __call__(self, text: str | None) -> tuple | None:
        """Counts, groups as text, and the distinct links ``(a << 32) + b`` with
        how often each occurs; None for a text without tokens, or one that a
        tokenizer does not give back byte by byte."""
        start, counts, texts, links, times = 0, np.zeros(4, np.int64), [], [], []
        while start < len(text or ""):
            cut = _WORD_START.search(text, start + PART_CHARS)
            part, start = text[start : cut.start() if cut else None], cut.end() if cut else len(text)
            found = self._part(part)
            if not found:
                return None
            n_a, n_b, groups, every = found
            counts += (n_a, n_b, len(groups), len(every))
            texts.append(";".join(groups.tolist()))
            for held, new in zip((links, times), np.unique(every, return_counts=True)):
                held.append(new)
        if not links:
            return None
        distinct, place = np.unique(np.concatenate(links), return_inverse=True)
        return *counts.tolist(), ";".join(texts), distinct, np.bincount(place, np.concatenate(times)).astype(np.int32)


@lru_cache(maxsize=1)
def _aligner(byte_level: bytes, pieces: bytes) -> Aligner:
    return Aligner(byte_level, pieces)


def load_tokenizers(byte_level: str | None = None, pieces: str | None = None) -> tuple[bytes, bytes]:
    """The files of a byte-level tokenizer and of a piece model, read where the
    job is started, so executors need no copy.  The defaults lie in the folder
    that the environment variable ``TOKENIZER_DIR`` names."""
    names = byte_level or "byte_bpe_50k.json", pieces or "piece_bpe_32k.model"
    files = []
    for name in names:
        with open(os.path.join(os.environ.get("TOKENIZER_DIR", ""), name), "rb") as file:
            files.append(file.read())
    return tuple(files)


def align_texts(docs: DataFrame, tokenizers: tuple[bytes, bytes], text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Align each text under both tokenizers, one row per row of ``docs``.

    Returns the columns ``keep``, the numbers of tokens (``n_a``, ``n_b``),
    groups and links, ``groups`` as ``a1,a2|b1;a3|b2,b3``, and the distinct
    links: ``a`` and ``b`` are linked ``n`` times.  Texts that are null, empty
    or not given back byte by byte have no tokens: zeros, and no groups.
    """
    rows = docs.select(F.col(text_col).cast("string").alias("text"), F.struct(*keep).alias("row"))
    kinds = {"bigint": pa.int64(), "string": pa.string(), "array<int>": pa.list_(pa.int32())}
    fields = [(name, kinds[kind]) for name, kind in (c.split() for c in ALIGNED.split(", "))]
    nothing = (0, 0, 0, 0, "", np.zeros(0, np.int64), np.zeros(0, np.int32))

    def batch_of(kept, results):
        *counts, groups, codes, times = zip(*results)
        offsets = pa.array(np.concatenate([[0], np.cumsum([len(c) for c in codes])]), pa.int32())
        codes = np.concatenate(codes)
        lists = [(codes >> 32).astype(np.int32), (codes & 0xFFFFFFFF).astype(np.int32), np.concatenate(times)]
        arrays = [kept, *[pa.array(c, pa.int64()) for c in counts], pa.array(groups, pa.string())]
        return pa.RecordBatch.from_arrays([*arrays, *[pa.ListArray.from_arrays(offsets, pa.array(x)) for x in lists]], ["row", *[f[0] for f in fields]])

    def run(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        aligner = _aligner(*tokenizers)
        for batch in batches:
            results, size, start = [], 0, 0
            for i, text in enumerate(batch.column(0)):
                results.append(aligner(text.as_py()) or nothing)
                size += 200 + len(results[-1][4]) + 12 * len(results[-1][5])
                if size > BATCH_BYTES:
                    yield batch_of(batch.column(1)[start : i + 1], results)
                    results, size, start = [], 0, i + 1
            if results:
                yield batch_of(batch.column(1)[start:], results)

    schema = f"row {rows.schema['row'].dataType.simpleString()}, {ALIGNED}"
    return rows.mapInArrow(run, schema).select("row.*", *[f[0] for f in fields])


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair of tokens is linked in all texts, and whether no
    other ``a`` is linked to its ``b`` more often (``best``)."""
    pairs = aligned.select(F.inline(F.arrays_zip("a", "b", "n"))).groupBy("a", "b").agg(F.sum("n").alias("links"))
    return pairs.withColumn("best", F.col("links") == F.max("links").over(Window.partitionBy("b")))


def score_links(aligned: DataFrame, counts: DataFrame, key: str) -> DataFrame:
    """For each row of ``aligned`` with links, by its unique ``key``: how many
    of them are the best for their ``b`` (``n_best``), and the sum of their
    counts over all links (``count_sum``).

    At most 200,000 pairs can each hold a 200,000th of all links.  These are
    looked up in a broadcast table; the others are joined by pair.
    """
    total = counts.agg(F.sum("links")).first()[0] or 0
    frequent = F.broadcast(counts.where(F.col("links") * FREQUENT >= total))
    links, pair = aligned.select(key, F.inline(F.arrays_zip("a", "b", "n"))), ["a", "b"]
    rare = links.join(frequent, pair, "left_anti").join(counts.where(F.col("links") * FREQUENT < total), pair)
    sums = [F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("links")).alias("count_sum")]
    parts = [part.groupBy(key).agg(*sums) for part in (links.join(frequent, pair), rare)]
    return parts[0].unionByName(parts[1]).groupBy(key).agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the documents in ``folder`` fall into tokens that cover each other,
    with a hash of the groups in place of their text."""
    aligned = align_texts(spark.read.parquet(f"{folder}/documents.parquet"), load_tokenizers())
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    counted = ["doc_id", "n_a", "n_b", "n_groups", "n_links"]
    aligned = cut_lineage(aligned.select(F.monotonically_increasing_id().alias("key"), *counted, digest, "a", "b", "n"), "aligned")
    scores = score_links(aligned, cut_lineage(link_counts(aligned), "links"), "key")
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return aligned.join(scores, "key", "left").select(*counted, zero("n_best"), zero("count_sum"), "groups_sha256")
