"""Writers: parquet tables, CSV exports and keyed upserts by partition overwrite.

Upserts never append blindly: the rows of the affected partitions are recomputed from
the table and the new rows, written to a log beside the table, and then put in place with
dynamic partition overwrite. An overwrite removes the old rows before the new ones are in;
if it stops there, the next update finishes it from the log, so no stored row is lost and
reruns converge to the same table.

Outputs that are written anew as a whole go into a version of their own, published last.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_READ_OPTIONS = {"header": "true", "positiveInf": "Infinity", "negativeInf": "-Infinity", "nanValue": "NaN"}


def by_folder(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """``df`` with the rows of a folder in one task each, which writes one file instead of one per task."""
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(tasks, *partition_by)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    if partition_by:
        by_folder(df, partition_by).write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """CSV with a header and no index column, overwriting earlier output."""
    w = (by_folder(df, partition_by) if partition_by else df).write.mode("overwrite").option("header", "true")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export back with its declared schema (partition columns included)."""
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)


@contextmanager
def new_version(spark: SparkSession, path: str) -> Iterator[str]:
    """A fresh folder under ``path`` to write the next version of an output into.

    It becomes the current version when the block ends without an error. A mark with the next number
    then names it. Creating that empty file happens as a whole or not at all, so a stopped write
    leaves the earlier version current. Versions stay until their owner removes them.
    """
    version = uuid.uuid4().hex
    yield f"{path.rstrip('/')}/versions/{version}"
    number = max(_marks(spark, path), default=(0, ""))[0] + 1
    files, mark = _located(spark, f"{path.rstrip('/')}/published/{number:09d}-{version}")
    files.create(mark, False).close()


def current_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the version of ``path`` that was finished last, if any."""
    marks = _marks(spark, path)
    return f"{path.rstrip('/')}/versions/{max(marks)[1]}" if marks else None


def _marks(spark: SparkSession, path: str) -> list[tuple[int, str]]:
    files, folder = _located(spark, f"{path.rstrip('/')}/published")
    names = [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []
    return [(int(number), version) for number, _, version in (n.partition("-") for n in names)]


def _located(spark: SparkSession, path: str):
    """The file system of ``path``, and the path as that takes it."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def table_exists(spark: SparkSession, path: str) -> bool:
    files, found = _located(spark, path)
    return files.exists(found)


def is_finished(spark: SparkSession, path: str) -> bool:
    """Whether a write of the whole table has succeeded; a stopped one leaves a folder without the mark."""
    return table_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def _put_in_place(spark: SparkSession, log: str, path: str, partition_by: list[str]) -> None:
    rows = by_folder(spark.read.parquet(f"{log}/rows"), partition_by)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)
    files, done = _located(spark, f"{log}/done")
    files.create(done).close()


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace the partitions of ``path`` that ``df`` has rows of; ``df`` may read ``path`` itself.

    The table must have one writer at a time, which calls :func:`finish_stopped_update` before it
    reads what it is going to replace.
    """
    spark = df.sparkSession
    log = f"{path.rstrip('/')}_updates/{uuid.uuid4().hex}"
    df.write.parquet(f"{log}/rows")
    _put_in_place(spark, log, path, partition_by)
    files, own = _located(spark, log)
    files.delete(own, True)


def finish_stopped_update(spark: SparkSession, path: str, partition_by: list[str]) -> None:
    """Put in place what an update of ``path`` had logged in full when it stopped."""
    logs = f"{path.rstrip('/')}_updates"
    if not table_exists(spark, logs):
        return
    files, folder = _located(spark, logs)
    for entry in files.listStatus(folder):
        log = entry.getPath().toString()
        if is_finished(spark, f"{log}/rows") and not table_exists(spark, f"{log}/done"):
            _put_in_place(spark, log, path, partition_by)


def upsert_latest(
    spark: SparkSession,
    new_rows: DataFrame,
    path: str,
    key: list[str],
    order: list[str],
    partition_col: str,
) -> None:
    """Keep, per key, the row with the greatest ``order`` among the table and ``new_rows``.

    Only partitions (values of ``partition_col``) touched by ``new_rows`` are rewritten.
    The result does not depend on batch boundaries or arrival order, and repeating an
    upsert changes nothing.
    """
    cols = new_rows.columns
    finish_stopped_update(spark, path, [partition_col])
    if table_exists(spark, path):
        touched = new_rows.select(partition_col).distinct()
        old = spark.read.parquet(path).join(touched, partition_col, "left_semi").select(*cols)
        both = old.unionByName(new_rows)
    else:
        both = new_rows
    w = Window.partitionBy(*key).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    merged = both.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")
    replace_partitions(merged, path, [partition_col])


def replace_partition(df: DataFrame, path: str, partition_col: str, value: str) -> None:
    """Replace one partition of a partitioned table with exactly ``df``'s rows.

    An empty ``df`` leaves the partition empty, so rows that no longer qualify are gone.
    """
    df.drop(partition_col).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{partition_col}={value}")
