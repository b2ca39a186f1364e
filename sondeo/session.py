"""Spark session settings used by the jobs and their tests."""

from __future__ import annotations

import atexit
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC dates, adaptive execution (runtime
# coalescing, skew-join splitting and broadcast conversion) and Arrow.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    # in local mode the driver is the only executor
    "spark.driver.memory": "8g",
    "spark.ui.showConsoleProgress": "false",
    # many Python workers share a machine: one BLAS thread each
    "spark.executorEnv.OPENBLAS_NUM_THREADS": "1",
    "spark.executorEnv.OMP_NUM_THREADS": "1",
    "spark.executorEnv.MKL_NUM_THREADS": "1",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "sondeo", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library expects."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Shared folder for lineage cuts and intermediate tables.

    A cluster names it in ``spark.checkpoint.dir``; that setting is always
    used when present. Only a local session may leave it unset: a fresh
    scratch folder then serves. On a cluster a local folder would scatter the
    files over the executors' own disks, so there the setting is required.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured
    if not is_local(sc.master):
        raise ValueError(f"spark.checkpoint.dir must name a shared folder when the master is {sc.master}")
    path = tempfile.mkdtemp(prefix="sondeo-ckpt-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def is_local(master: str) -> bool:
    """Whether the driver's own process runs every task."""
    return master == "local" or master.startswith("local[")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A path under the shared checkpoint folder for a written intermediate."""
    return os.path.join(checkpoint_dir(spark), name)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per application).

    Jobs that run Python on executors (the model fit and the draws) call
    this. The package is zipped into a fresh scratch folder and added with
    ``addPyFile``, which distributes it to every executor.
    """
    import shutil
    import sondeo

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(sondeo.__file__))
    out_dir = tempfile.mkdtemp(prefix="sondeo-pkg-")
    archive = shutil.make_archive(os.path.join(out_dir, "sondeo"), "zip",
                                  root_dir=os.path.dirname(pkg_dir), base_dir="sondeo")
    sc.addPyFile(archive)
    _SHIPPED.add(app)


def materialize(df, name: str = "table"):
    """Compute a DataFrame once and cut its lineage with a written table.

    The rows are written as Parquet to a new folder under the shared
    ``spark.checkpoint.dir`` (see ``checkpoint_dir``) and read back, so later
    stages re-read them instead of recomputing a long chain, and a lost
    executor does not force that recomputation. The folder is removed when
    the application ends.
    """
    spark = df.sparkSession
    path = scratch_path(spark, f"{name}-{uuid.uuid4().hex}")
    df.write.mode("errorifexists").parquet(path)
    remove_at_exit(spark, path)
    return spark.read.schema(df.schema).parquet(path)


_OWN_FOLDERS: list[tuple[SparkSession, str]] = []


def remove_at_exit(spark: SparkSession, path: str) -> None:
    """Have a folder that this run has just made removed when Python ends."""
    if not _OWN_FOLDERS:
        atexit.register(_remove_own_folders)
    _OWN_FOLDERS.append((spark, path))


def _remove_own_folders() -> None:
    while _OWN_FOLDERS:
        spark, path = _OWN_FOLDERS.pop()
        if spark.sparkContext._jsc is None:  # stopped: its file systems are closed
            continue
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
