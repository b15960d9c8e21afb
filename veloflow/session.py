"""Session settings and shared working folders.

Jobs that write tables or cut lineage put their files under the cluster's
shared checkpoint folder (``spark.checkpoint.dir``).  The setting is read from
the session; a private folder is made only for a local session where it is
unset, as in tests.
"""

from __future__ import annotations

import io
import os
import tempfile
import uuid
import zipfile
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", app: str = "veloflow",
                  shuffle_partitions: int = 8, driver_memory: str = "4g") -> SparkSession:
    """A session with adaptive execution and no web UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.driver.memory", driver_memory)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Uses the folder set on the context, else ``spark.checkpoint.dir``.  A local
    session without either gets a fresh private folder; a cluster session
    without one is an error, since a machine-local folder would not be shared.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="veloflow-ckpt-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run of a job, under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/veloflow/{name}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, name: str, by: str | None = None) -> DataFrame:
    """Write ``df`` to the session's shared work folder and read it back.

    This cuts the lineage, so a lost executor repeats no finished step, and
    later reads take only the columns they need.  With ``by``, rows of each of
    its values lie in a folder of their own.
    """
    path = work_dir(df.sparkSession, name)
    writer = df.repartition(by).write.partitionBy(by) if by else df.write
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the session's Python workers.

    Operators that run Python inside tasks (``mapInPandas``, ``applyInPandas``)
    call this first.  The package is zipped once per session into the shared
    checkpoint folder and added with ``addPyFile``.
    """
    sc = spark.sparkContext
    if getattr(sc, "_veloflow_shipped", False):
        return
    from .storage import write_bytes
    package = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, files in os.walk(package):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(folder, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(package)))
    target = f"{work_dir(spark, 'pyfiles')}/veloflow.zip"
    write_bytes(target, buf.getvalue())
    sc.addPyFile(target)
    sc._veloflow_shipped = True


@contextmanager
def session_conf(spark: SparkSession, settings: dict[str, str]):
    """Apply SQL settings for the duration of a block, then restore them."""
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
