"""The manifest against a plain hash tree over lists."""

from __future__ import annotations

import hashlib
import zlib

import pytest

from docweave.llm import merkle_manifest
from tests.llm.rows import DOCS, ODD_TEXTS, documents, sentence


def H(*values: str) -> str:
    return hashlib.sha256("".join(values).encode()).hexdigest()


def _leaf(row, text) -> str:
    values = [None if v is None else str(v) for v in (row["doc_id"], row["source"], row["lang"], row["n_chars"], text)]
    return H(*["-" if v is None else f"{len(v.encode())}:{v}" for v in values])


def _tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root of the nodes, and for each the siblings left and right per level."""
    paths, level = [[] for _ in nodes], nodes
    width = 1
    while len(level) > 1:
        for i, path in enumerate(paths):
            at = i // width
            start = at - at % 8
            path.append(("".join(level[start:at]), "".join(level[at + 1 : start + 8])))
        level = [H(*level[i : i + 8]) for i in range(0, len(level), 8)]
        width *= 8
    return "".join(level), paths


def expected(rows: list[dict]) -> list[tuple]:
    parts = {}
    for row in rows:
        parts.setdefault(row["lang"], []).append(row)
    names = sorted(parts, key=lambda x: (x is not None, (x or "").encode()))
    trees = []
    for name in names:
        parts[name].sort(key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, _leaf(r, r["text"])))
        trees.append(_tree([_leaf(r, r["text"]) for r in parts[name]]))
    root, above = _tree([subroot for subroot, _ in trees])
    out = []
    for name, (subroot, paths), more in zip(names, trees, above):
        for row, path in zip(parts[name], paths):
            text = row["text"]
            if text and row["doc_id"] is not None and zlib.crc32(str(row["doc_id"]).encode()) % 3 == 0:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            node = _leaf(row, text)
            for left, right in path + more:
                node = H(left, node, right)
            proof = H(*[left + right for left, right in path + more])
            out.append((row["doc_id"], _leaf(row, row["text"]), subroot, root, proof, node, node == root))
    return sorted(out, key=repr)


def _check(spark, scratch, docs) -> list[tuple]:
    docs.write.parquet(f"{scratch}/documents.parquet")
    got = merkle_manifest.document_manifest(spark, scratch)
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    rows = sorted(map(tuple, got.collect()), key=repr)
    assert rows == expected([r.asDict() for r in docs.collect()])
    return rows


def test_odd_documents(spark, scratch):
    texts = [*ODD_TEXTS, *[sentence(i).title() for i in range(90)]]
    odd = [(None, "No Id", "en", None, 4), (None, None, None, None, None), (5, "Again", "é", "x", 1), (5, "Again", "é", "x", 1), (5, "Other", "é", "x", 1)]
    rows = _check(spark, scratch, documents(spark, texts).union(spark.createDataFrame(odd, DOCS)))
    changed = [r for r in rows if not r[-1]]
    assert 10 < len(changed) < 50


@pytest.mark.parametrize("count", [0, 1, 8, 9, 65])
def test_small_trees(spark, scratch, count):
    rows = [(i * 7, f"Text {i}", "de", "s", None) for i in range(count)]
    _check(spark, scratch, spark.createDataFrame(rows, DOCS))


def test_a_part_of_several_blocks(spark, scratch):
    rows = [(i, f"Text {i}", "de" if i % 50 else "en", "s", i) for i in range(2 * merkle_manifest.BLOCK + 300)]
    _check(spark, scratch, spark.createDataFrame(rows, DOCS).repartition(7))


def test_columns_named_like_results(spark):
    rows = spark.createDataFrame([(1, "en", H("a"), "mine", "kept"), (2, "en", H("b"), "mine", "kept")], "doc_id int, lang string, leaf string, root string, item string")
    proofs = merkle_manifest.prove(rows)
    assert proofs.columns == ["doc_id", "lang", "leaf", "item", "subroot", "root", "path"]
    assert {(r.root, r.item) for r in proofs.collect()} == {(H(H("a"), H("b")), "kept")}
