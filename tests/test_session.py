"""Where jobs keep intermediate tables."""

from __future__ import annotations

import time
from types import SimpleNamespace

import pytest

from driftline.operators.joins import stored
from driftline.session import checkpoint_dir


@pytest.mark.parametrize("master", ["spark://host:7077", "yarn", "local-cluster[2,1,1024]"])
def test_a_cluster_needs_a_shared_checkpoint_folder(master):
    context = SimpleNamespace(getCheckpointDir=lambda: None, master=master)
    session = SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default: default))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_dir(session)
