from pathlib import Path
from unittest import mock

import pytest

from tallygate.workspace import (
    IterationState,
    materialize,
    materialized,
    scratch_scope,
    get_shared_folder,
)


def get_source_folder(df) -> Path:
    return Path(df.inputFiles()[0].removeprefix("file://")).parent


def test_materialized_writes_to_checkpoint_dir_and_cleans_up_on_exit(spark):
    with materialized(spark.range(3)) as df:
        folder = get_source_folder(df)
        assert folder.parent == Path(spark.conf.get("spark.checkpoint.dir"))
        assert df.count() == 3
    assert not folder.exists()


def test_iteration_state_keeps_only_latest_result(spark):
    state = IterationState()
    first_df = state.advance(spark.range(3))
    second_df = state.advance(first_df.filter("id > 0"))
    assert not get_source_folder(first_df).exists()
    assert second_df.count() == 2


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    with scratch_scope():
        outer_folder = get_source_folder(materialize(spark.range(3)))
        with pytest.raises(KeyError), scratch_scope():
            inner_folder = get_source_folder(materialize(spark.range(3)))
            raise KeyError
        assert (outer_folder.exists(), inner_folder.exists()) == (True, False)
    assert not outer_folder.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)
