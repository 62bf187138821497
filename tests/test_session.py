from unittest.mock import Mock

import pytest

from hearthline.session import resolve_output_dir, get_shared_dir


def make_mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_output_dir_defaults_to_unique_path_under_shared_dir():
    spark = make_mock_session("yarn", "hdfs:///shared/")
    first_dir = resolve_output_dir(spark, None)
    second_dir = resolve_output_dir(spark, None)
    assert (
        first_dir.startswith("hdfs:///shared/hearthline-") and first_dir != second_dir
    )
    assert resolve_output_dir(spark, "given") == "given"


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_mock_session("yarn", None))
