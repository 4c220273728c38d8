"""Where checkpoints go."""

from types import SimpleNamespace

import pytest

from staylens.session import checkpoint_root


def test_cluster_without_shared_folder_is_refused():
    """A made-up session of a cluster whose settings name no checkpoint folder."""
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default=None: default))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(session)


def test_named_folder_is_kept(spark):
    assert checkpoint_root(spark) == spark.sparkContext.getCheckpointDir().rstrip("/")
