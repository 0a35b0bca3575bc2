"""Session helpers: a tuned builder and the shared scratch folder for written tables.

Jobs that must persist a table (a snapshot, a split, a log) or cut a long lineage write under the
folder the cluster names in ``spark.checkpoint.dir``. That folder is read from the session; a local
session without one (tests, a laptop) gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app: str = "tessera", master: str | None = None, **conf: str) -> SparkSession:
    """A session with UTC time, adaptive execution and skew-join handling switched on."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def scratch_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Taken from ``spark.checkpoint.dir`` (or an already set checkpoint folder). Only a local-mode
    session without one gets a new folder here; a cluster session must name a shared one.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        current = sc._jsc.sc().getCheckpointDir()
        if current.isDefined():
            configured = os.path.dirname(current.get())
    if configured:
        if sc._jsc.sc().getCheckpointDir().isEmpty():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="tessera-")
    sc._conf.set("spark.checkpoint.dir", folder)
    sc.setCheckpointDir(folder)
    return folder


def new_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique location under the scratch folder."""
    return f"{scratch_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by=None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back (lineage cut)."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    reader = df.sparkSession.read if partition_by else df.sparkSession.read.schema(df.schema)  # known, so no job reads it from the files
    return reader.parquet(path)


def persist_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a new table in the scratch folder and return it read back."""
    return write_table(df, new_path(df.sparkSession, name))


def latest_version(spark: SparkSession, store: str) -> tuple[int, DataFrame | None]:
    """Number and table of the last complete version in a folder of versions; 0 and None if there is none."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{store}/version=*/_SUCCESS")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    last = max((int(f.getPath().getParent().getName().split("=")[1]) for f in files), default=0)
    return last, spark.read.parquet(f"{store}/version={last}") if last else None


def publish_version(df: DataFrame, store: str) -> DataFrame:
    """Write ``df`` as the next version in ``store`` and return it read back.

    A version counts once its ``_SUCCESS`` file is there, which Spark writes last. So readers go from the old
    version to the new one in a single step, and a job that fails half-way changes nothing for them.
    """
    number = latest_version(df.sparkSession, store)[0] + 1
    return write_table(df, f"{store}/version={number}")


def checkpoint(df: DataFrame) -> DataFrame:
    """Reliable checkpoint to the shared folder: survives executor loss, cuts lineage."""
    scratch_dir(df.sparkSession)
    return df.checkpoint(eager=True)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per application).

    Jobs that run Python inside tasks (``mapInPandas``, ``applyInPandas``) need the package on the
    executors. A zip of it is placed in the shared scratch folder and added with ``addPyFile``, so
    every executor fetches the same archive. On a shared file system that is not local, the archive
    is built in a private staging folder on the driver and uploaded with the Hadoop file system API.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    import shutil

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    target = new_path(spark, "python-package")
    if "://" not in target or target.startswith("file:"):
        folder = target.replace("file://", "").replace("file:", "")
        os.makedirs(folder, exist_ok=True)
        archive = shutil.make_archive(os.path.join(folder, "tessera"), "zip", os.path.dirname(pkg_dir), "tessera")
    else:
        staging = tempfile.mkdtemp(prefix="tessera-pkg-")
        local = shutil.make_archive(os.path.join(staging, "tessera"), "zip", os.path.dirname(pkg_dir), "tessera")
        jvm = sc._jvm
        dest = jvm.org.apache.hadoop.fs.Path(f"{target}/tessera.zip")
        dest.getFileSystem(sc._jsc.hadoopConfiguration()).copyFromLocalFile(jvm.org.apache.hadoop.fs.Path(local), dest)
        archive = f"{target}/tessera.zip"
    sc.addPyFile(archive)
    _SHIPPED.add(key)
