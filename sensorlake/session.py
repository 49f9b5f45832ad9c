"""Session setup and the shared folder for written tables.

All time arithmetic assumes a UTC session, so every job calls `configure` first.
Written tables and streaming checkpoints go under the cluster's shared checkpoint
folder (`spark.checkpoint.dir`), or under `sensorlake.lake.dir` when that is set.
"""

from __future__ import annotations

import io
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

# Keeps the time zone that the session had before `configure` changed it to UTC.
CALLER_ZONE = "sensorlake.caller.timeZone"
# UTC by its other name, so that a caller who sets the zone to UTC later can be told apart.
_OWN_UTC = "Etc/UTC"

_SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Pin the session to UTC, enable adaptive execution, make sure reliable checkpoints
    have a folder and that executors can import this package (idempotent)."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    if zone not in ("UTC", _OWN_UTC):
        spark.conf.set(CALLER_ZONE, zone)
        spark.conf.set("spark.sql.session.timeZone", _OWN_UTC)
    for key, value in _SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    checkpoint_dir(spark)
    ship_package(spark)
    return spark


def caller_zone(spark: SparkSession) -> str:
    """The session's time zone as the caller last set it."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    return spark.conf.get(CALLER_ZONE, zone) if zone == _OWN_UTC else zone


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Add this package to the executors' Python path, once per application.

    Python code that runs in tasks (data sources, pandas functions) is
    unpickled on the executors and needs the package there. A zip of its modules is
    built in memory, written into the shared lake folder and added with `addPyFile`."""
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    import sensorlake

    pkg = os.path.dirname(os.path.abspath(sensorlake.__file__))
    root = os.path.dirname(pkg)
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as z:
        for dirpath, _, files in os.walk(pkg):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(dirpath, name)
                    z.write(full, os.path.relpath(full, root))
    target = _join(lake_dir(spark), "_code", f"sensorlake-{uuid.uuid4().hex}.zip")
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    out = path.getFileSystem(sc._jsc.hadoopConfiguration()).create(path, True)
    try:
        out.write(bytearray(buffer.getvalue()))
    finally:
        out.close()
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Read from `spark.checkpoint.dir` (or the context's checkpoint directory). Only a
    local-mode session without the setting gets a fresh folder of its own, because a
    machine-local folder is invisible to the executors of a real cluster.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            configured = current
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        configured = tempfile.mkdtemp(prefix="sensorlake-ckpt-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(configured)
    return configured


def lake_dir(spark: SparkSession) -> str:
    """Root folder for tables the jobs write: `sensorlake.lake.dir`, else under the checkpoint folder."""
    configured = spark.conf.get("sensorlake.lake.dir", None)
    if configured:
        return configured
    return _join(checkpoint_dir(spark), "sensorlake")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job; runs never share or overwrite each other's files."""
    return _join(lake_dir(spark), job, uuid.uuid4().hex)


def _join(base: str, *parts: str) -> str:
    base = base.rstrip("/")
    return "/".join([base, *parts])


def local_path(path: str) -> str | None:
    """The local filesystem path behind `path`, or None for a remote scheme."""
    if path.startswith("file:"):
        return path[len("file:"):].replace("///", "/", 1) if path.startswith("file:///") else path[5:]
    if "://" in path:
        return None
    return os.path.abspath(path)
