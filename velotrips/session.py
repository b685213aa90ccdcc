"""Session helpers: wall-clock time handling and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

# Trip times are stored as instants whose UTC clock reading is the local wall-clock time. Every
# hour, weekday, date and clock-time derivation must therefore run in a UTC session.
WALL_CLOCK_ZONE = "UTC"


def use_wall_clock(spark: SparkSession) -> SparkSession:
    """Pin the session time zone so timestamps read back as the recorded wall clock."""
    if spark.conf.get("spark.sql.session.timeZone", None) != WALL_CLOCK_ZONE:
        spark.conf.set("spark.sql.session.timeZone", WALL_CLOCK_ZONE)
    return spark


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    try:
        current = spark.sparkContext.getCheckpointDir()
    except Exception:
        current = None
    if current:
        return current
    try:
        return spark.conf.get("spark.checkpoint.dir", None)
    except Exception:
        return None


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that write intermediate tables or checkpoint lineage put them here, because every
    executor can reach it and it survives the loss of an executor. When the setting is absent and
    Spark runs in local mode, a fresh private folder is created and registered; on a cluster the
    setting is required.
    """
    found = _configured_checkpoint_dir(spark)
    if found:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(found)
        return found.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    local = tempfile.mkdtemp(prefix="run-")
    spark.sparkContext.setCheckpointDir(local)
    return _configured_checkpoint_dir(spark).rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder, one per call."""
    return f"{shared_dir(spark)}/velotrips/{name}-{uuid.uuid4().hex[:12]}"


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to a new folder under the shared folder and read back.

    Later steps start from the files, so a lost executor does not repeat what came before, and the
    shuffle files of these rows leave the executors' disks as soon as they are written.
    """
    spark = rows.sparkSession
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before, folder = spark.conf.get(setting), fresh_dir(spark, name)
    spark.conf.set(setting, "true")
    try:
        rows.write.parquet(folder)
    finally:
        spark.conf.set(setting, before)
    return spark.read.schema(rows.schema).parquet(folder)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so local-mode paths can be handed to Python file APIs."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def is_local_fs(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def ensure_local_dir(path: str) -> None:
    if is_local_fs(path):
        os.makedirs(local_path(path), exist_ok=True)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers that run its Arrow batch functions.

    A zip of the package is written once per application to a local temporary file of the driver,
    and ``addPyFile`` hands it to every executor, whatever store the shared folder is on.
    """
    sc = spark.sparkContext
    if getattr(sc, "_velotrips_shipped", False):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(os.path.realpath(tempfile.mkdtemp(prefix="run-")), "velotrips.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    archive.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(target)
    sc._velotrips_shipped = True
