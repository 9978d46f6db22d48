"""Tests for checkpoint storage and row limits on driver-side collects."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from webmart import runtime


def local_path(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = runtime.materialize(spark.range(5))
    checkpoint_dir = local_path(runtime.get_checkpoint_dir(spark))
    assert all(
        local_path(file).is_relative_to(checkpoint_dir)
        for file in materialized_df.inputFiles()
    )
    assert materialized_df.count() == 5


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_transient_steps_deletes_only_its_own_checkpoints(spark):
    outer_df = runtime.materialize(spark.range(5))
    with runtime.transient_steps(spark):
        files = runtime.materialize(outer_df).inputFiles()
    assert files and not any(local_path(file).exists() for file in files)
    assert outer_df.count() == 5


def test_transient_steps_can_retain_result(spark):
    with runtime.transient_steps(spark) as retain:
        first_df, second_df = runtime.run_concurrently(
            spark, [lambda: runtime.materialize(spark.range(5))] * 2
        )
        retained_df = retain(first_df.filter("id > 2"))
        files = first_df.inputFiles() + second_df.inputFiles()
    assert not any(local_path(file).exists() for file in files)
    assert retained_df.count() == 2


def test_replace_checkpoint_deletes_only_checkpoint_files(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "own"))
    source_df = spark.read.parquet(str(tmp_path / "own"))
    first_df = runtime.replace_checkpoint(source_df, source_df)
    second_df = runtime.replace_checkpoint(first_df, first_df)
    assert not any(local_path(file).exists() for file in first_df.inputFiles())
    assert source_df.count() == second_df.count() == 3


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(runtime.collect_bounded(spark.range(3), limit=3)) == 3
    with pytest.raises(ValueError, match="at most 3 rows"):
        runtime.collect_bounded(spark.range(4), limit=3)
