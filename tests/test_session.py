"""Session helpers: work folders, lineage cuts and concurrent actions."""

from __future__ import annotations

import os

import pytest

from docweave.session import cut_lineage, fresh_path, recorded_paths, remove_paths, run_together, work_dir


def test_work_dir_is_the_checkpoint_folder(spark):
    folder = work_dir(spark)
    assert folder
    assert fresh_path(spark, "x") != fresh_path(spark, "x")
    assert fresh_path(spark, "x").startswith(folder + "/x-")


def test_cut_lineage_keeps_the_rows(spark):
    df = spark.range(100).selectExpr("id", "id * 2 AS twice")
    cut = cut_lineage(df.where("id % 3 = 0"))
    assert sorted(r.twice for r in cut.collect()) == [2 * i for i in range(0, 100, 3)]


def test_run_together_returns_results_in_order(spark):
    results = run_together(*[(lambda n=n: spark.range(n).count()) for n in (5, 1, 3)])
    assert results == [5, 1, 3]


def test_run_together_raises_the_failure(spark):
    def fails():
        raise RuntimeError("write failed")

    with pytest.raises(RuntimeError, match="write failed"):
        run_together(lambda: spark.range(3).count(), fails)


def test_a_cluster_without_a_shared_folder_is_an_error():
    class Settings:
        def get(self, key, default=None):
            return default

    class Context:
        master = "spark://master:7077"

        def getCheckpointDir(self):
            return None

    class Session:
        conf, sparkContext = Settings(), Context()

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        work_dir(Session())


def test_recorded_paths_are_removed_and_others_stay(spark):
    kept = cut_lineage(spark.range(3))
    with recorded_paths() as made:
        cut_lineage(spark.range(4))
        with recorded_paths() as inner:
            cut_lineage(spark.range(5))
    assert len(made) == 2 and made[1:] == inner
    remove_paths(spark, made)
    assert not any(os.path.exists(path.removeprefix("file:")) for path in made)
    assert kept.count() == 3
