"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from docweave.llm.components import linked_groups
from docweave.llm.minmax_dedup import BLOCK_DOCUMENTS, _forest, _meetings, near_duplicates, shared_shingles
from docweave.llm.shingles import shingle_sets
from tests.llm.rows import ODD_TEXTS, documents, sentence


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _groups(texts):
    sets, owner = [_shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((owner[i], owner[j]))
                owner = [low if o == high else o for o in owner]
    return owner


def test_groups_match_all_pairs(spark):
    draw, texts = random.Random(5), [*ODD_TEXTS]
    for seed in range(12):
        words = sentence(seed, draw.randint(30, 200)).split()
        for edits in (0, 1, 2, 3, 4, 5, 6):
            copy = list(words)
            for at in draw.sample(range(len(copy)), edits):
                copy[at] = f"edit{at}"
            texts.append(" ".join(copy).upper() if edits == 1 else "\n".join(copy))
    found = {r.doc_id: r for r in near_duplicates(documents(spark, texts)).collect()}
    assert [found[i].component_id for i in range(len(texts))] == _groups(texts)
    assert [found[i].n_shingles for i in range(len(texts))] == [len(_shingles(t)) for t in texts]
    assert all(r.kept == (r.doc_id == r.component_id) for r in found.values())


def test_no_documents_and_rows_without_an_id(spark):
    docs = documents(spark, ["a b c d e f", "a b c d e f"])
    assert near_duplicates(docs.limit(0)).count() == 0
    nameless = docs.withColumn("doc_id", F.lit(None).cast("bigint"))
    assert [tuple(r) for r in near_duplicates(nameless).collect()] == [(None, 2, None, True)] * 2
    mixed = {tuple(r) for r in near_duplicates(docs.union(nameless)).collect()}
    assert mixed == {(0, 2, 0, True), (1, 2, 0, False), (None, 2, None, True)}


def test_a_chain_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 80), (80, 90), (5, 5)], "a long, b long")
    found = dict(linked_groups(edges).collect())
    assert found == {**{i: 0 for i in range(1, 41)}, 90: 80}


def test_shared_shingles_counts_every_pair():
    draw = np.random.default_rng(1)
    sets = [np.unique(draw.integers(0, 9000, n)) for n in (0, 1, 500, 6000, 6000)]
    shared, sizes = shared_shingles(pa.array(sets, pa.list_(pa.int64())))
    assert sizes.tolist() == [len(s) for s in sets]
    other = ~np.eye(len(sets), dtype=bool)
    assert (shared[other] == np.array([[len(np.intersect1d(a, b)) for b in sets] for a in sets])[other]).all()


def test_words_end_at_texts_and_at_every_kind_of_space():
    texts = pa.array(["a\tb\x0bc\x0cd\re", "a b c d e", None, "A B C D E", "a\xa0b c d e"]).slice(0)
    sets = [s.tolist() for s in shingle_sets(texts)]
    assert sets[0] == sets[1] == sets[3] and sets[2] == [] and sets[4] != sets[1]


def test_blocks_of_short_texts_are_bounded_and_all_meet(spark):
    n = 5 * BLOCK_DOCUMENTS
    buckets = spark.range(n).select("id", F.lit(6).cast("long").alias("n_shingles"), F.lit(1).cast("long").alias("bucket"))
    rows = _meetings(buckets, spark.createDataFrame([], "node bigint, component bigint")).toPandas()
    assert rows.groupby("meeting").size().max() < 2.5 * BLOCK_DOCUMENTS
    met = np.zeros((n, n), bool)
    for _, part in rows.groupby("meeting"):
        met[np.ix_(part["id"], part["id"])] = True
    assert met.all()


def test_parts_of_a_large_component_do_not_meet(spark):
    n = 6 * BLOCK_DOCUMENTS
    buckets = spark.range(n).select("id", F.lit(6).cast("long").alias("n_shingles"), F.lit(1).cast("long").alias("bucket"))
    owner = buckets.where(f"id > 20 and id < {n - 20}").select(F.col("id").alias("node"), F.lit(21).cast("bigint").alias("component"))
    rows = _meetings(buckets, owner).toPandas()
    assert rows["meeting"].nunique() == 7 and rows.groupby("meeting").size().max() < 1.3 * BLOCK_DOCUMENTS
    strays = {*range(21), *range(n - 20, n)}
    assert all(strays <= set(part["id"]) for _, part in rows.groupby("meeting"))
    assert set(rows["id"]) == set(range(n))


def test_few_links_connect_all_components():
    draw = np.random.default_rng(3)
    for size in (1, 2, 30, 80):
        component = draw.integers(0, size, size)
        near = draw.random((size, size)) < 2 / size
        near = (near | near.T) & (component[:, None] != component[None, :])
        a, b = _forest(near, component)
        assert near[a, b].all()
        groups = lambda links: _labels(size, [*links, *[(i, j) for i in range(size) for j in range(i) if component[i] == component[j]]])
        whole = groups(zip(*np.nonzero(near)))
        assert groups(zip(a, b)) == whole and len(a) == len(set(component)) - len(set(whole))


def _labels(size, links):
    owner = list(range(size))
    for i, j in links:
        low, high = sorted((owner[i], owner[j]))
        owner = [low if o == high else o for o in owner]
    return owner
