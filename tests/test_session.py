import os

import pytest

from sondeo import session


class _Conf(dict):
    pass


class _Context:
    """Just what the choice of folder asks a Spark context."""

    def __init__(self, master, folder=None, conf=None):
        self.master, self.folder, self.conf = master, folder, _Conf(conf or {})

    def getCheckpointDir(self):
        return self.folder

    def getConf(self):
        return self.conf

    def setCheckpointDir(self, path):
        self.folder = path


class _Session:
    def __init__(self, *args, **kwargs):
        self.sparkContext = _Context(*args, **kwargs)


def test_named_folder_is_used():
    spark = _Session("yarn", conf={"spark.checkpoint.dir": "hdfs:///shared"})
    assert session.checkpoint_dir(spark) == "hdfs:///shared"
    assert session.checkpoint_dir(_Session("yarn", folder="hdfs:///set")) == "hdfs:///set"


@pytest.mark.parametrize("master", ["yarn", "spark://host:7077", "local-cluster[3,2,1024]"])
def test_cluster_without_shared_folder_fails(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.checkpoint_dir(_Session(master))


def test_local_run_makes_its_own_folder():
    spark = _Session("local[4]")
    assert os.path.isdir(session.checkpoint_dir(spark))


def test_materialized_table_is_removed_at_exit(spark):
    table = session.materialize(spark.range(3), "numbers")
    path = table.inputFiles()[0].removeprefix("file://").rpartition("/")[0]
    assert table.count() == 3 and os.path.isdir(path)
    own = [entry for entry in session._OWN_FOLDERS if entry[1].endswith(os.path.basename(path))]
    kept = [entry for entry in session._OWN_FOLDERS if entry not in own]
    session._OWN_FOLDERS[:] = own
    session._remove_own_folders()
    session._OWN_FOLDERS[:] = kept
    assert not os.path.exists(path)
