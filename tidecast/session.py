"""Session-level helpers: shared folders, materialized tables, shipping the package."""

from __future__ import annotations

import atexit
import hashlib
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

_SHIPPED: set[str] = set()
_MATERIALIZED: dict[str, SparkSession] = {}


def shared_root(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must be present; a local session without it gets a
    fresh scratch folder so that tests and single-machine runs work.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="tidecast-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
    return root


def output_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A fresh folder for one run of ``job`` under the shared root.

    ``tidecast.output.dir`` overrides the root for published outputs.
    """
    root = spark.conf.get("tidecast.output.dir", None) or os.path.join(
        shared_root(spark), "tidecast-output")
    return os.path.join(root, job, run_id or new_run_id())


def data_key(data_dir: str) -> str:
    """A short stable name for an input folder, to key outputs derived from it."""
    place = data_dir.rstrip("/") if "://" in data_dir else os.path.abspath(data_dir)
    return hashlib.md5(place.encode()).hexdigest()[:12]


def new_run_id() -> str:
    return uuid.uuid4().hex


def materialize(df: DataFrame) -> tuple[DataFrame, str]:
    """Write ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    Returns the re-read frame and its path. The table is computed once (a reliable RDD
    checkpoint of an unpersisted plan runs the plan twice), so later steps neither
    repeat expensive work nor depend on executors that may be lost. Tables written
    here are removed by :func:`discard`, or when the Python process ends.
    """
    spark = df.sparkSession
    path = os.path.join(shared_root(spark), "materialized", new_run_id())
    df.write.parquet(path)
    if not _MATERIALIZED:
        atexit.register(_discard_all)
    _MATERIALIZED[path] = spark
    return spark.read.schema(df.schema).parquet(path), path


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` read back from a materialized copy, see :func:`materialize`."""
    return materialize(df)[0]


def discard(path: str) -> None:
    """Remove a table that :func:`materialize` wrote in this process."""
    spark = _MATERIALIZED.pop(path, None)
    if spark is not None:
        target = spark._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def _discard_all() -> None:
    for path in list(_MATERIALIZED):
        try:
            discard(path)
        except Exception:   # the JVM may already have gone; the files then stay
            return


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt out by ``keys`` over as many parts as the session's shuffles have.

    Spark merges the parts of a shuffle by their compressed bytes. Daily rows of a series shrink
    to a few bytes each, so that one task would sort many millions of them in memory. A number
    that is given keeps the parts as they are.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(parts, *keys)


def ship_package(spark: SparkSession) -> None:
    """Make ``tidecast`` importable on every Python worker (once per application)."""
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    fd, path = tempfile.mkstemp(prefix="tidecast-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    spark.sparkContext.addPyFile(path)
    _SHIPPED.add(app)
