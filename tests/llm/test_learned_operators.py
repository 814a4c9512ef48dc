"""Mixing, URL verdicts, languages, quality and the whole pipeline."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from docweave.llm import mixture, string_kernel, url_filter, weak_quality
from tests.llm.rows import ODD_TEXTS, documents, sentence


def test_counts_reach_every_possible_budget():
    lengths, counts = [0, 3, 5, 11], [2, 3, 2, 1]
    sums = {sum(n * t for n, t in zip(lengths, taken)) for taken in itertools.product(*[range(c + 1) for c in counts])}
    for budget in range(35):
        taken = mixture.fit_counts(lengths, counts, budget)
        assert all(0 <= t <= c for t, c in zip(taken, counts))
        assert sum(n * t for n, t in zip(lengths, taken)) == max(x for x in sums if x <= budget)
    large = mixture.fit_counts(list(range(1, 400)), [50] * 399, 1_234_567)
    assert sum(n * t for n, t in zip(range(1, 400), large)) == 1_234_567 and 34 not in sums


def test_targets_stop_at_three_times_a_source():
    targets = mixture.share_targets({"b": 10, "a": 1000, None: 50})
    assert targets == {"a": 880.0, "b": 30.0, None: 150.0}
    assert mixture.share_targets({}) == {} and mixture.share_targets({"a": 0}) == {"a": 0.0}


def test_a_mix_comes_near_its_targets(spark):
    docs = documents(spark, [*ODD_TEXTS, *[sentence(s, 5 + s % 40) for s in range(400)]])
    mixed = mixture.mix_sources(docs)
    taken = mixed.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"))
    assert all(abs(r.taken - r.target) <= 1 for r in taken.collect())
    assert mixed.where("copies > 3").count() == 0 and mixed.count() == docs.count()
    assert mixed.exceptAll(mixture.mix_sources(docs)).count() == 0
    assert mixture.mix_sources(docs.limit(0)).count() == 0


def test_the_mix_returns_each_row_once_whatever_its_id(spark):
    docs = documents(spark, [sentence(i, 20) for i in range(40)])
    docs = docs.withColumn("doc_id", F.expr("case when doc_id < 10 then null when doc_id < 20 then 7 else doc_id end"))
    copies = {r.text: r.copies for r in mixture.add_copies(docs).collect()}
    assert len(copies) == mixture.add_copies(docs).count() == 40
    mixed = corpus_pipeline.mix_to_weights(spark, docs, "").collect()
    assert sorted((r.text, r.copies) for r in mixed) == sorted((t, n) for t, n in copies.items() if n)
    assert {None, 7} <= {r.doc_id for r in mixed}


def test_url_rules_win_and_trees_judge_the_rest(spark):
    hosts = ["a.example.net", "B.example.com", "x.org", "net", "deep.a.example.net:80"]
    urls = [f"http://{h}/{p}/{i}?q={i}#f" for i in range(40) for h in hosts for p in ("en", "de", "fr")]
    urls += [None, "", "no scheme", "http://", "://example.net/en/", "http://x.net", "HTTP://a.net?/de/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string").withColumn("host", F.lit(1))
    found = {r.page_id: r for r in url_filter.judge(pages).collect()}
    assert len(found) == len(urls)
    for i, url in enumerate(urls):
        rest = (url or "").partition("://")[2]
        host = rest.split("/")[0].split("?")[0].split("#")[0]
        path = rest[len(host) :].split("?")[0].split("#")[0]
        fits = [(v, r) for v, r in url_filter.RULES if f".{host.lower()}".endswith("." + r.partition("/")[0]) and path.startswith("/" + r.partition("/")[2])]
        verdict, rule = max(fits, key=lambda r: len(r[1]), default=(None, None))
        assert (found[i].host, found[i].path, found[i].rule) == (host.lower(), path, rule)
        assert found[i].verdict == verdict or verdict is None and found[i].verdict in ("allow", "block")
    assert url_filter.judge(pages.limit(0)).count() == 0


def test_languages_of_held_out_texts(spark, sf001):
    found = string_kernel.document_languages(spark, sf001).where("held_out")
    right = found.join(spark.read.parquet(f"{sf001}/documents.parquet"), "doc_id").where("lang_pred = lang or lang is null")
    assert right.count() >= 0.97 * found.count()


def test_texts_without_letters_have_no_language(spark):
    labels, matrix = string_kernel.train(documents(spark, [sentence(1)] * 4))
    found = string_kernel.identify(documents(spark, [*ODD_TEXTS, "12 34!"]), labels, matrix).collect()
    assert [(r.lang_pred, r.score) for r in found if r.doc_id in (0, 1, 2, 5, 10)] == [("und", 0.0)] * 5
    assert string_kernel.train(documents(spark, ODD_TEXTS).limit(0))[0] == []


def test_voters_and_classes_are_told_apart():
    draw = np.random.default_rng(2)
    good = draw.random(20000) < 0.8
    votes = np.where(draw.random((20000, 6)) < [0.95, 0.9, 0.8, 0.7, 0.9, 0.5], good[:, None], ~good[:, None]) + 1
    patterns, which, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    assert np.mean((weak_quality.estimate(patterns, counts) > 0.5)[which.ravel()] == good) > 0.95


def test_quality_agrees_with_labels_it_has_not_seen(spark, sf001):
    judged = weak_quality.document_quality(spark, sf001).join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id")
    assert judged.where("quality_kept = (quality = 1)").count() >= 0.95 * judged.count()


def test_quality_of_odd_texts(spark):
    found = weak_quality.classify(documents(spark, ODD_TEXTS)).collect()
    assert [r.quality_score for r in found if r.doc_id < 3] == [0.0] * 3 and len(found) == len(ODD_TEXTS)
    assert weak_quality.classify(documents(spark, ODD_TEXTS).limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_the_pipeline_keeps_its_promises(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    docs = spark.read.parquet(f"{path}/documents.parquet")
    done = corpus_pipeline.run(spark, path)
    assert done.columns == [*docs.columns, "copies"]
    assert 0 < done.count() < docs.count()
    assert done.select("text").distinct().count() == done.count()


def test_copies_and_passages_go_whatever_their_id(spark, scratch):
    text = [sentence(i) for i in range(6)]
    rows = [(3, text[0]), (None, text[0]), (5, text[0]), (5, text[1]), (6, text[2]), (6, text[2]), (None, text[3]), (None, text[4]), (7, text[5]), (7, text[4])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    left = [tuple(r) for r in corpus_pipeline.drop_near_copies(spark, docs, scratch).collect()]
    assert sorted(left, key=str) == sorted([(3, text[0]), (5, text[1]), (6, text[2]), (None, text[3]), (7, text[5]), (7, text[4])], key=str)

    spark.createDataFrame([("a", text[3]), ("b", text[4])], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    clean = [tuple(r) for r in corpus_pipeline.drop_benchmark_passages(spark, docs, scratch).collect()]
    assert sorted(clean, key=str) == sorted([r for r in rows if r[1] not in text[3:5]], key=str)


def test_samples_are_drawn_from_distinct_texts(spark):
    copies = spark.range(500).select(F.lit(None).cast("string").alias("none"))
    texts = spark.createDataFrame([("aa", "alpha beta gamma"), ("bb", "один два три"), ("bb", "четыре пять шесть")], "lang string, text string")
    labels, _ = string_kernel.train(texts.crossJoin(copies), per_label=4)
    assert labels == ["aa", "bb"]

    docs = spark.createDataFrame([(sentence(1),), ("BUY $$$ NOW ### " * 20,)], "text string").crossJoin(copies)
    scores = {r.quality_score for r in weak_quality.classify(docs, sample_rows=4).select("quality_score").distinct().collect()}
    assert len(scores) == 2

    urls = [(1, "http://a.net/x"), (2, "http://example.net/en/y"), (3, "http://b.org/z")]
    pages = spark.createDataFrame(urls, "page_id bigint, url string").crossJoin(copies)
    assert url_filter.judge(pages, sample_rows=4).count() == 1500
