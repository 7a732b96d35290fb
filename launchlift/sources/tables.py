"""Declared schemas and readers of the study's input tables.

Every reader applies a declared schema, so a delivered file with a missing required
column fails the whole input before any work is done, and column types never depend
on inference.
"""

from __future__ import annotations

import csv
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PANEL_SCHEMA = T.StructType(
    [
        T.StructField("series_id", T.LongType()),
        T.StructField("series_label", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("proxy_A", T.DoubleType()),
        T.StructField("proxy_B", T.DoubleType()),
        T.StructField("control_market", T.DoubleType()),
        T.StructField("total_portfolio", T.DoubleType()),
    ]
)
PANEL_REQUIRED = ("series_id", "date", "proxy_A", "proxy_B", "control_market", "total_portfolio")

MEMBER_SALES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("market_id", T.LongType()),
        T.StructField("month", T.DateType()),
        T.StructField("item_code", T.StringType()),
        T.StructField("outlet_code", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("volume_hl", T.DoubleType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

PORTFOLIO_TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("market_id", T.LongType()),
        T.StructField("month", T.DateType()),
        T.StructField("total_hl", T.DoubleType()),
        T.StructField("revision", T.IntegerType()),
        T.StructField("reported_at", T.TimestampType()),
    ]
)

PRODUCTS_SCHEMA = T.StructType(
    [
        T.StructField("item_code", T.StringType()),
        T.StructField("item_name", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("pack_ml", T.IntegerType()),
        T.StructField("proxy_group", T.StringType()),
        T.StructField("is_innovation", T.BooleanType()),
        T.StructField("launch_date", T.DateType()),
    ]
)

MARKETS_SCHEMA = T.StructType(
    [
        T.StructField("market_id", T.LongType()),
        T.StructField("market_name", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("control_market_id", T.LongType()),
        T.StructField("opened_on", T.DateType()),
    ]
)

STUDIES_SCHEMA = T.StructType(
    [
        T.StructField("study_id", T.LongType()),
        T.StructField("series_id", T.LongType()),
        T.StructField("launch_date", T.DateType()),
        T.StructField("first_analysis_month", T.DateType()),
        T.StructField("latest_analysis_month", T.DateType()),
        T.StructField("training_years", T.IntegerType()),
        T.StructField("n_seasons", T.IntegerType()),
        T.StructField("niter", T.IntegerType()),
        T.StructField("burnin", T.IntegerType()),
        T.StructField("ci_level", T.DoubleType()),
        T.StructField("backtest_min_train", T.IntegerType()),
        T.StructField("backtest_horizon", T.IntegerType()),
        T.StructField("backtest_step", T.IntegerType()),
        T.StructField("proxy_cols", T.ArrayType(T.StringType())),
        T.StructField("sku_names", T.ArrayType(T.StringType())),
        T.StructField("created_at", T.TimestampType()),
    ]
)

SAMPLER_DRAWS_SCHEMA = T.StructType(
    [
        T.StructField("draw_set_id", T.LongType()),
        T.StructField("study_id", T.LongType()),
        T.StructField("phase", T.StringType()),
        T.StructField("window_end", T.DateType()),
        T.StructField("horizon_step", T.IntegerType()),
        T.StructField("forecast_month", T.DateType()),
        T.StructField("grp", T.StringType()),
        T.StructField("draws", T.ArrayType(T.DoubleType())),
        T.StructField("status", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("run_at", T.TimestampType()),
    ]
)

SAMPLER_FITTED_SCHEMA = T.StructType(
    [
        T.StructField("study_id", T.LongType()),
        T.StructField("phase", T.StringType()),
        T.StructField("window_end", T.DateType()),
        T.StructField("month", T.DateType()),
        T.StructField("grp", T.StringType()),
        T.StructField("fitted_norm", T.DoubleType()),
        T.StructField("run_at", T.TimestampType()),
    ]
)

TARGET_PANEL_SCHEMA = T.StructType(
    [
        T.StructField("series_id", T.LongType()),
        T.StructField("month", T.DateType()),
        T.StructField("measure", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]
)

SCHEMAS = {
    "monthly_panel": PANEL_SCHEMA,
    "member_sales": MEMBER_SALES_SCHEMA,
    "portfolio_totals": PORTFOLIO_TOTALS_SCHEMA,
    "products": PRODUCTS_SCHEMA,
    "markets": MARKETS_SCHEMA,
    "studies": STUDIES_SCHEMA,
    "sampler_draws": SAMPLER_DRAWS_SCHEMA,
    "sampler_chains": SAMPLER_DRAWS_SCHEMA,
    "sampler_fitted": SAMPLER_FITTED_SCHEMA,
    "target_panel": TARGET_PANEL_SCHEMA,
    "target_studies": STUDIES_SCHEMA,
    "target_draws": SAMPLER_DRAWS_SCHEMA,
    "target_fitted": SAMPLER_FITTED_SCHEMA,
}


class SchemaError(ValueError):
    """A delivered table lacks a required column or has an incompatible type."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_declared(spark: SparkSession, path: str, schema: T.StructType, required=None) -> DataFrame:
    """Read a parquet table and project it onto a declared schema.

    Columns are cast to the declared types; a required column that the file lacks is a
    :class:`SchemaError` for the whole input. Optional columns the file lacks are NULL.
    """
    raw = spark.read.parquet(path)
    present = set(raw.columns)
    names = [f.name for f in schema.fields]
    required = names if required is None else list(required)
    missing = [c for c in required if c not in present]
    if missing:
        raise SchemaError(f"{path}: missing required columns {missing}")
    cols = []
    for f in schema.fields:
        if f.name in present:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return raw.select(*cols)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the study's tables from folder ``root`` with its declared schema."""
    schema = SCHEMAS[name]
    required = PANEL_REQUIRED if name == "monthly_panel" else None
    return read_declared(spark, table_path(root, name), schema, required)


def read_plain(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read any other parquet table of folder ``root`` as it is."""
    return spark.read.parquet(table_path(root, name))


#: Quotes inside quoted text are doubled; text may hold line breaks and outer spaces.
PANEL_CSV_OPTIONS = {
    "quote": '"', "escape": '"', "multiLine": True,
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def files_by_header(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """Names of the CSV files under ``path`` by their header, read from each file's first line."""
    lines = spark.read.text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
    )
    first = lines.where("block = 0").groupBy("file").agg(F.min_by("value", "line").alias("header"))
    found: dict[tuple[str, ...], list[str]] = {}
    for row in first.orderBy("file").collect():
        header = tuple(next(csv.reader([row["header"]])))
        found.setdefault(header, []).append(unquote(row["file"]))
    return found


def read_panel_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a monthly panel delivered as CSV files with headers, with the declared panel schema.

    Columns are matched by name, file by file, as their order may differ; others are ignored.
    ``date`` stays text, so the panel goes through the same date parsing and checks as a parquet
    delivery. A number that can't be read is NULL, and a file without a required column fails
    before any work is done.
    """
    parts = []
    for header, files in files_by_header(spark, path).items():
        missing = [c for c in PANEL_REQUIRED if c not in header]
        if missing:
            raise SchemaError(f"{files[0]}: missing required columns {missing}")
        text = T.StructType([T.StructField(c, T.StringType()) for c in header])
        raw = spark.read.options(header=True, **PANEL_CSV_OPTIONS).schema(text).csv(files)
        parts.append(raw.select(*[
            (F.col(f.name) if f.name in header else F.lit(None)).try_cast(f.dataType).alias(f.name)
            for f in PANEL_SCHEMA.fields
        ]))
    if not parts:
        raise SchemaError(f"{path}: no file with a header")
    return reduce(DataFrame.unionByName, parts)
