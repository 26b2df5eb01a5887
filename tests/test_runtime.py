from unittest.mock import Mock

import pytest

from tidemark.runtime import (
    CHECKPOINT_SETTING,
    run_concurrently,
    new_scratch_path,
    get_shared_folder,
)


def test_scratch_paths_are_unique_and_under_configured_shared_folder(spark):
    first = new_scratch_path(spark, "x")
    second = new_scratch_path(spark, "x")
    assert first != second
    assert spark.conf.get(CHECKPOINT_SETTING) in first


def test_missing_shared_folder_raises_on_cluster():
    mock_spark = Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = (
        mock_spark.conf.get.return_value
    ) = None
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(mock_spark)


def test_local_shared_folder_warns_on_cluster():
    mock_spark = Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.side_effect = [
        None,
        "file:/scratch/app",
        "file:/scratch/app",
    ]
    with pytest.warns(UserWarning, match="every executor"):
        get_shared_folder(mock_spark)


def test_run_concurrently_raises_after_other_jobs_finish(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: completed.append(spark.range(3).count())
        )
    assert completed == [3]
