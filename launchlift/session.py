"""Session-level helpers: checkpoint folder and output locations."""

from __future__ import annotations

import atexit
import gc
import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "launchlift.output.dir"
PACKAGE = os.path.dirname(os.path.abspath(__file__))

_shipped_to: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the session's Python workers, once per application.

    Functions that run inside tasks are imported there by name, so the workers need the
    package even where it is installed on the submitting machine alone.
    """
    sc = spark.sparkContext
    if sc.applicationId in _shipped_to:
        return
    folder = os.path.realpath(tempfile.mkdtemp(prefix="launchlift-"))
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    parent, name = os.path.split(PACKAGE)
    sc.addPyFile(shutil.make_archive(os.path.join(folder, name), "zip", root_dir=parent, base_dir=name))
    _shipped_to.add(sc.applicationId)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    The SparkContext's checkpoint folder or ``spark.checkpoint.dir`` when set; else a
    folder under the session's warehouse directory (``spark.sql.warehouse.dir``), which
    is where the cluster keeps shared tables. Jobs that cut lineage or write
    intermediate tables need a folder every executor can reach.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if found:
        return found
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not conf:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        if not on_shared_storage(sc.master, warehouse):
            raise ValueError(f"set spark.checkpoint.dir to a folder that all executors share; {warehouse} is local")
        conf = warehouse.rstrip("/") + "/_launchlift_checkpoints"
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def on_shared_storage(master: str, folder: str) -> bool:
    """Whether all executors can reach ``folder``: a local file path will do on one machine only."""
    return master.startswith("local") or not folder.startswith(("file:", "/"))


def output_dir(spark: SparkSession, name: str) -> str:
    """Folder for the tables a job writes.

    ``launchlift.output.dir`` when configured, else a fresh folder under the shared
    checkpoint folder, so the job never writes to an executor-local path.
    """
    base = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not base:
        base = checkpoint_dir(spark).rstrip("/") + "/launchlift-output"
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df, spark: SparkSession | None = None):
    """Compute ``df`` once and cut its lineage for the plans that reuse it.

    Uses a reliable checkpoint in the session's shared checkpoint folder, so a lost
    executor costs a re-read rather than a recomputation of the whole upstream plan.
    """
    spark = spark or df.sparkSession
    checkpoint_dir(spark)
    return df.checkpoint(eager=True)


def release_shuffles(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files of plans that nothing refers to any more.

    It does so when the driver collects garbage, which may take long to happen by itself. Worth
    calling between the steps of a job that shuffles whole texts.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()
