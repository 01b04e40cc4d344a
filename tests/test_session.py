from types import SimpleNamespace

import pytest

from orderlake.session import run_in_parallel, checkpoint_to_storage, create_scratch_dir
from tests.support.faults import SimulatedJobFailure


def test_checkpointed_rows_are_read_from_checkpoint_dir(spark):
    files = checkpoint_to_storage(spark.range(10)).inputFiles()
    assert files
    assert all(spark.conf.get("spark.checkpoint.dir") in file for file in files)


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_dir(SimpleNamespace(sparkContext=context, conf={}), "step")


def test_parallel_actions_all_finish_before_a_failure_is_raised(spark):
    def fail():
        raise SimulatedJobFailure

    results = []
    with pytest.raises(SimulatedJobFailure):
        run_in_parallel(spark, fail, lambda: results.append(spark.range(3).count()))
    assert results == [3]
