"""Session helpers: a tuned SparkSession and the shared scratch folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "climgrid", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    Adaptive execution re-plans shuffles at run time (partition coalescing and
    skew-join splitting), the session time zone is pinned to UTC so month
    boundaries never move, and Arrow carries data to the few Python stages.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name storage every executor can reach. Only
    a local-mode session without the setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="run-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def filesystem(path: str):
    """(pyarrow file system, path inside it) for a local path or a ``scheme://`` URI.

    ``file:`` URIs, as Spark reports local folders, map to the local file system.
    """
    from pyarrow import fs
    if path.startswith("file:"):
        inner = path[len("file:"):]
        while inner.startswith("//"):
            inner = inner[1:]
        return fs.LocalFileSystem(), inner
    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared checkpoint folder for one job's output."""
    root = checkpoint_root(spark)
    return os.path.join(root.rstrip("/"), "climgrid", f"{name}-{uuid.uuid4().hex[:12]}")


def ship_code() -> None:
    """Send this package's functions to Python workers by value.

    Executor-side Python (``mapInPandas`` and friends) then works whether or
    not the package is installed on the workers.
    """
    from pyspark import cloudpickle

    import climgrid
    cloudpickle.register_pickle_by_value(climgrid)
