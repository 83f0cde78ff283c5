"""Tests for the storage location and cleanup of intermediate results."""

from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import pytest

from keyloom.sources.snapshots import publish
from keyloom.workspace import (
    CHECKPOINT_DIR_CONFIG_KEY,
    materialize,
    scratch_run,
    get_checkpoint_dir,
    write_aside,
)
from tests.helpers import list_scratch_files


def test_intermediate_tables_are_written_to_session_checkpoint_dir(spark):
    (file,) = write_aside(spark.range(0, 3, 1, 1)).inputFiles()
    assert get_checkpoint_dir(spark).removeprefix("file:") in file


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONFIG_KEY):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_run_cleans_up_only_files_created_by_run_and_its_steps(spark, tmp_path):
    df = spark.range(0, 3, 1, 1)
    with scratch_run():
        outer_df = write_aside(df)
        with pytest.raises(ZeroDivisionError), scratch_run(), publish(
            spark, tmp_path
        ) as draft:
            with ThreadPoolExecutor() as pool:
                other_thread_df = pool.submit(materialize, df).result()
            files_before = list_scratch_files(spark)
            for materialize_fn in (write_aside, materialize):
                assert (
                    materialize_fn(df).count()
                    == draft.alongside(materialize_fn, df).result().count()
                    == 3
                )
            assert len(list_scratch_files(spark) - files_before) == 4
            raise ZeroDivisionError
        assert list_scratch_files(spark) == files_before and outer_df.count() == 3
    assert (
        len(files_before - list_scratch_files(spark)) == 1
        and other_thread_df.count() == 3
    )
