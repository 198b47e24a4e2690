from types import SimpleNamespace

import pytest

from rillet.session import checkpoint_root


def _session(master, conf):
    """Stands in for a session; a test has no cluster to connect to."""
    return SimpleNamespace(conf=SimpleNamespace(get=lambda key, default=None: conf.get(key, default)),
                           sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None))


def test_checkpoint_folder():
    warehouse = {"spark.sql.warehouse.dir": "file:/data/warehouse/"}
    assert checkpoint_root(_session("local[2]", warehouse)) == "file:/data/warehouse/checkpoints"
    assert checkpoint_root(_session("yarn", {**warehouse, "spark.checkpoint.dir": "hdfs:/shared"})) == "hdfs:/shared"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(_session("yarn", warehouse))
