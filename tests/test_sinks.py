"""Exports round-trip, and keyed upserts converge whatever the order or repetition."""

from __future__ import annotations

import datetime as dt
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from launchlift import jobs
from launchlift.sources import sinks

TOTALS = T.StructType(
    [
        T.StructField("market_id", T.LongType()),
        T.StructField("month", T.DateType()),
        T.StructField("total_hl", T.DoubleType()),
        T.StructField("revision", T.IntegerType()),
        T.StructField("reported_at", T.TimestampType()),
    ]
)


def _reports():
    """Made-up restated reports: a NULL latest revision, a late first report, a copy."""
    m1, m2 = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    at = [dt.datetime(2024, 3, d) for d in range(1, 6)]
    return [
        (1, m1, 10.0, 1, at[0]), (1, m1, 12.0, 2, at[2]), (1, m1, None, 3, at[4]),
        (1, m2, 20.0, 2, at[3]), (1, m2, 19.0, 1, at[1]), (1, m2, 19.0, 1, at[1]),
        (2, m1, float("nan"), 1, at[0]), (2, m1, 5.0, 1, at[1]),
    ]


def test_csv_export_round_trips(spark, scratch):
    rows = [(1, dt.date(2024, 1, 1), float("inf"), float("-inf"), 0.25, True), (2, dt.date(2024, 2, 1), 1.5, None, -3.0, False)]
    schema = T.StructType(
        [
            T.StructField("study_id", T.LongType()), T.StructField("month", T.DateType()),
            T.StructField("mape", T.DoubleType()), T.StructField("r2", T.DoubleType()),
            T.StructField("lift", T.DoubleType()), T.StructField("ok", T.BooleanType()),
        ]
    )
    df = spark.createDataFrame(rows, schema)
    sinks.write_csv(df, f"{scratch}/csv", partition_by=["study_id"])
    sinks.write_csv(df, f"{scratch}/csv", partition_by=["study_id"])
    back = sinks.read_csv(spark, f"{scratch}/csv", schema).select(*schema.names)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_replace_partition_is_idempotent(spark, scratch):
    df = spark.createDataFrame([(1, "2024-01-01", 1.0), (2, "2024-01-01", 2.0)], "k long, month string, v double")
    path = f"{scratch}/t"
    sinks.write_table(df, path, partition_by=["month"])
    for _ in range(2):
        sinks.replace_partition(df.where("k = 1"), path, "month", "2024-01-01")
    assert [tuple(r) for r in spark.read.parquet(path).collect()] == [(1, 1.0, dt.date(2024, 1, 1))]


def test_refresh_has_all_columns_of_the_impact_rows(spark, large, scratch):
    month = dt.date(2024, 6, 1)
    got = jobs.monthly_lift_refresh(spark, large, month, f"{scratch}/impact")
    want = jobs.lift_from_draws(spark, large).where(F.col("month") == month)
    assert got.columns == want.columns and set(spark.read.parquet(f"{scratch}/impact").columns) == set(want.columns)
    values = [F.round(n, 6) if t == "double" else F.col(n) for n, t in want.dtypes if n != "coherence_err"]
    assert sorted(map(repr, got.select(values).collect())) == sorted(map(repr, want.select(values).collect())) != []


def test_refresh_after_a_stopped_first_write(spark, large, scratch):
    """A folder without the mark of a finished write counts as no table; a later refresh changes one month only."""
    path = f"{scratch}/impact"
    month = dt.date(2024, 6, 1)
    jobs.monthly_lift_refresh(spark, large, month, path)
    whole = sorted(map(repr, spark.read.parquet(path).select("study_id", "month").collect()))
    stopped = f"{scratch}/stopped"
    spark.read.parquet(path).where(F.col("month") == month).drop("month").write.parquet(f"{stopped}/month={month}")
    for _ in range(2):
        got = jobs.monthly_lift_refresh(spark, large, month, stopped)
        assert sorted(map(repr, spark.read.parquet(stopped).select("study_id", "month").collect())) == whole
    want = spark.read.parquet(path).where(F.col("month") == month).select("study_id", F.round("delta_mean", 6))
    assert sorted(got.select("study_id", F.round("delta_mean", 6)).collect()) == sorted(want.collect()) != []


def test_a_folder_of_an_export_has_one_file(spark, scratch):
    """Not one from each task that held some of its rows."""
    rows = spark.range(400).select((F.col("id") % 5).alias("study_id"), "id").repartition(8)
    sinks.write_csv(rows, f"{scratch}/csv", partition_by=["study_id"])
    sinks.write_table(rows, f"{scratch}/parquet", partition_by=["study_id"])
    for kind in ("csv", "parquet"):
        assert [len(list(d.glob("part-*"))) for d in Path(scratch, kind).glob("study_id=*")] == [1] * 5
    assert spark.read.parquet(f"{scratch}/parquet").exceptAll(rows.select("id", F.col("study_id").cast("int"))).isEmpty()
    assert sinks.read_csv(spark, f"{scratch}/csv", rows.schema).select(rows.columns).exceptAll(rows).isEmpty()
