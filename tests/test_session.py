"""Tests that checkpoints use the configured directory and never fall back to a local one on a cluster."""

from types import SimpleNamespace

import pytest

from coatcast.session import CHECKPOINT_SETTING, checkpoint_folder, run_concurrently


def make_fake_session(
    master: str, configured_dir: str | None, current_dir: str | None = None
) -> SimpleNamespace:
    dirs = [current_dir]
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: dirs[-1], setCheckpointDir=dirs.append
    )
    return SimpleNamespace(
        sparkContext=context, conf={CHECKPOINT_SETTING: configured_dir}
    )


@pytest.mark.parametrize("current", [None, "file:/elsewhere"])
def test_uses_configured_checkpoint_dir(current):
    assert (
        checkpoint_folder(make_fake_session("yarn", "hdfs://nodes/shared", current))
        == "hdfs://nodes/shared"
    )


def test_reuses_existing_checkpoint_dir_under_configured_dir():
    assert (
        checkpoint_folder(
            make_fake_session("yarn", "/shared/", "hdfs://nodes/shared/7")
        )
        == "hdfs://nodes/shared/7"
    )


def test_cluster_without_shared_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        checkpoint_folder(make_fake_session("yarn", None))


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(5).count) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
