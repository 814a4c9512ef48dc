"""Aligned tokens against whole texts encoded at once."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from docweave.llm import token_alignment
from docweave.llm.token_alignment import Aligner
from tests.llm.rows import ODD_TEXTS, documents, sentence

# Made-up texts that are hard to cut alike.
HARD = [
    " leading", "trailing ", "a  b   c", "tab\tand\nline \n x", "<|endoftext|> <s> </s> <unk> <0x41>", "it's we'll 's", "漢字かな交じり文 です",
    "🙂🙃 ok", "é ́x", "a▁b", " x  y", "x" * 5000, " " * 5000 + "x", "\x1c \x1f", "don ' t", "1234567 89,000.5", "ﬁ ½", "a ​b",
]


@pytest.fixture(scope="module")
def tokenizers():
    return token_alignment.load_tokenizers()


def _whole(aligner: Aligner, text: str | None):
    """Groups and links by comparing the byte ranges of all tokens of a text."""
    if not text:
        return [], []
    a = [(i, aligner.a_bytes[i]) for i in aligner.a.encode(" " + text, add_special_tokens=False).ids]
    b = [(i, aligner.b_bytes[i]) for i in aligner.b.encode(text)]
    if {b"".join(x for _, x in side) for side in (a, b)} != {(" " + text).encode()}:
        return [], []
    ranges, ends = [], []
    for side in (a, b):
        at, spans = 0, []
        for i, value in side:
            spans.append((i, at, at + len(value)))
            at += len(value)
        ranges.append(spans)
        ends.append({stop for _, _, stop in spans})
    groups, links, start = [], [], 0
    for stop in sorted(ends[0] & ends[1]):
        inside = [[s for s in spans if start <= s[1] < stop] for spans in ranges]
        groups.append("|".join(",".join(str(s[0]) for s in side) for side in inside))
        links += [(x[0], y[0]) for x in inside[0] for y in inside[1] if x[1] < y[2] and y[1] < x[2]]
        start = stop
    return groups, links


def _texts():
    draw = random.Random(5)
    parts = ["the", " ", "  ", "\n", "'s", "é", "漢", ".", ",", "12", "Zx", "́", "-"]
    mixed = ["".join(draw.choice(parts) for _ in range(60)) for _ in range(80)]
    return [*ODD_TEXTS[:6], *ODD_TEXTS[8:], *HARD[:11], *HARD[13:], *mixed, *[sentence(i, 40).title() for i in range(20)]]


def test_documents_match_whole_texts(spark, scratch, tokenizers):
    aligner, texts = Aligner(*tokenizers), _texts()
    documents(spark, texts).repartition(3).write.parquet(f"{scratch}/documents.parquet")
    whole = [_whole(aligner, text) for text in texts]
    counts = Counter(link for _, links in whole for link in links)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    got = token_alignment.document_alignment(spark, scratch)
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    found = {r.doc_id: tuple(r)[1:] for r in got.collect()}
    assert len(found) == len(texts)
    for i, (groups, links) in enumerate(whole):
        sides = [sum(len(g.split("|")[k].split(",")) for g in groups) for k in (0, 1)]
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        scores = sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links)
        assert found[i] == (*sides, len(groups), len(links), *scores, digest), repr(texts[i])
    assert sum(not groups for groups, _ in whole) < 8


def test_rare_links_are_joined(spark, tokenizers, monkeypatch):
    docs = documents(spark, [sentence(i, 30) for i in range(30)])
    aligned = token_alignment.align_texts(docs, tokenizers)
    counts = token_alignment.link_counts(aligned)
    want = sorted(token_alignment.score_links(aligned, counts, "doc_id").collect())
    monkeypatch.setattr(token_alignment, "FREQUENT", 50)
    assert sorted(token_alignment.score_links(aligned, counts, "doc_id").collect()) == want


def test_long_texts_are_aligned_in_parts(tokenizers, monkeypatch):
    aligner = Aligner(*tokenizers)
    text = " ".join(sentence(i) for i in range(20)) + " " + "x" * 300
    want = aligner(text)
    monkeypatch.setattr(token_alignment, "PART_CHARS", 100)
    got = aligner(text)
    assert got[:5] == want[:5] and all((x == y).all() for x, y in zip(got[5:], want[5:]))
    assert aligner(" " * 2_000_000)[0] > 0 and aligner("x" * 1_000_000)[0] > 0


def test_repeated_and_missing_ids(spark, scratch):
    rows = [(None, "one two"), (None, "one two"), (1, "one two"), (1, None), (1, "three")]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{scratch}/documents.parquet")
    got = [(r.doc_id, r.n_links, r.n_best, r.count_sum) for r in token_alignment.document_alignment(spark, scratch).collect()]
    assert sorted(got, key=repr) == [(1, 0, 0, 0), (1, 1, 1, 1), (1, 2, 2, 6), (None, 2, 2, 6), (None, 2, 2, 6)]


def test_no_documents(spark, scratch):
    documents(spark, [""]).limit(0).write.parquet(f"{scratch}/documents.parquet")
    assert token_alignment.document_alignment(spark, scratch).count() == 0
