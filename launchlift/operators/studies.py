"""Study configuration checks and study-level views of the valid panel.

A study names one panel series, a launch date, an analysis range and model settings.
Study tables are small relative to the panel; every join below is an equi-join on
``series_id`` that Spark may broadcast when adaptive execution measures the study side
as small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchlift import settings as S

STUDY_SETTINGS = [
    "study_id",
    "series_id",
    "launch_date",
    "first_analysis_month",
    "latest_analysis_month",
    "training_years",
    "n_seasons",
    "niter",
    "burnin",
    "ci_level",
    "backtest_min_train",
    "backtest_horizon",
    "backtest_step",
    "proxy_cols",
    "sku_names",
]


def series_spans(valid: DataFrame) -> DataFrame:
    """First and last month and row count of every valid series."""
    return valid.groupBy("series_id").agg(
        F.min("date").alias("series_first"),
        F.max("date").alias("series_last"),
        F.count(F.lit(1)).alias("series_rows"),
    )


def pre_launch_counts(studies: DataFrame, valid: DataFrame) -> DataFrame:
    """Pre-launch months of each study whose series is valid (inner on the series)."""
    s = studies.select("study_id", "series_id", "launch_date", "backtest_min_train", "backtest_horizon")
    joined = s.join(valid.select("series_id", "date"), "series_id")
    before = F.col("date") < F.col("launch_date")
    return joined.groupBy("study_id", "series_id", "backtest_min_train", "backtest_horizon").agg(
        F.count_if(before).cast("int").alias("n_pre_launch"),
        F.min(F.when(before, F.col("date"))).alias("first_month"),
        F.max(F.when(before, F.col("date"))).alias("last_month"),
    )


def pre_launch(studies: DataFrame, valid: DataFrame) -> DataFrame:
    """Pre-launch history of each study and whether it is long enough for a backtest."""
    c = pre_launch_counts(studies, valid)
    return c.select(
        "study_id",
        "n_pre_launch",
        "first_month",
        "last_month",
        (F.col("n_pre_launch") >= F.col("backtest_min_train") + F.col("backtest_horizon")).alias("enough"),
    )


def placebo_studies(studies: DataFrame, valid: DataFrame) -> DataFrame:
    """``studies`` with the months of their valid panel before launch as analysis months."""
    last = F.least(F.trunc(F.date_sub("launch_date", 1), "month"), F.col("series_last"))
    own = studies.join(series_spans(valid), "series_id").where(last >= F.col("series_first"))
    months = {"first_analysis_month": F.col("series_first"), "latest_analysis_month": last}
    return own.select(*[months.get(c, F.col(c)).alias(c) for c in studies.columns])


def validate_studies(studies: DataFrame, valid: DataFrame) -> DataFrame:
    """First failing configuration check of each study, NULL when it is usable."""
    counts = pre_launch_counts(studies, valid).select("study_id", "n_pre_launch", F.lit(True).alias("has_series"))
    s = studies.join(counts, "study_id", "left")
    bad_proxy = F.exists(F.col("proxy_cols"), lambda p: ~p.isin(*S.PROXY_COLUMNS) | p.isNull())
    n_pre = F.coalesce(F.col("n_pre_launch"), F.lit(0))
    error = (
        F.when(F.col("has_series").isNull(), F.lit("no_series"))
        .when(F.size("sku_names") != F.size("proxy_cols"), F.lit("sku_count"))
        .when(bad_proxy, F.lit("bad_proxy"))
        .when(F.col("burnin") >= F.col("niter"), F.lit("burnin"))
        .when(F.col("first_analysis_month") > F.col("latest_analysis_month"), F.lit("range"))
        .when(n_pre < F.col("backtest_min_train") + F.col("backtest_horizon"), F.lit("too_few_pre_launch"))
    )
    return s.select("study_id", "series_id", n_pre.cast("int").alias("n_pre_launch"), error.alias("error"))


def proxies_long(studies: DataFrame, valid: DataFrame) -> DataFrame:
    """One row per study, month and configured target, in the study's target order.

    A study naming a column other than the two proxies is a configuration error and
    yields no rows.
    """
    ok = studies.where(
        ~F.exists(F.col("proxy_cols"), lambda p: ~p.isin(*S.PROXY_COLUMNS) | p.isNull())
    ).select("study_id", "series_id", F.posexplode("proxy_cols").alias("pos", "grp"))
    rows = ok.join(valid, "series_id")
    y = F.when(F.col("grp") == "proxy_A", F.col("proxy_A")).otherwise(F.col("proxy_B"))
    return rows.select(
        "study_id", "date", "grp", (F.col("pos") + 1).cast("int").alias("grp_pos"), y.alias("y")
    )


def baseline_precondition(studies: DataFrame, valid: DataFrame) -> DataFrame:
    """Before launch, how close the reported total is to the sum of the two proxies."""
    rows = studies.select("study_id", "series_id", "launch_date").join(valid, "series_id").where(
        F.col("date") < F.col("launch_date")
    )
    both = F.col("proxy_A") + F.col("proxy_B")
    gap = F.col("total_portfolio") - both
    return rows.groupBy("study_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_months"),
        F.avg(gap).alias("mean_gap"),
        F.avg(F.when(both != 0, F.col("total_portfolio") / both)).alias("mean_ratio"),
        F.max(F.abs(gap)).alias("max_abs_gap"),
    )


def _study_sql(body: str) -> str:
    from launchlift.operators.panel import with_valid_panel

    return with_valid_panel(body)


# Reference SQL (DuckDB, over the delivered tables as views) of the study views of the
# valid panel; the test suite compares the Spark results with it.
PROXIES_LONG_SQL = _study_sql("""
ok_studies AS (
    SELECT study_id, series_id, proxy_cols FROM studies
    WHERE NOT list_bool_or(list_transform(proxy_cols, lambda p: p IS NULL OR p NOT IN ('proxy_A', 'proxy_B')))
),
targets AS (
    SELECT study_id, series_id, unnest(proxy_cols) AS grp, unnest(generate_series(1, len(proxy_cols))) AS grp_pos
    FROM ok_studies
)
SELECT t.study_id, v.date, t.grp, CAST(t.grp_pos AS INTEGER) AS grp_pos,
       CASE t.grp WHEN 'proxy_A' THEN v.proxy_A ELSE v.proxy_B END AS y
FROM targets t JOIN valid v USING (series_id)
""")

BASELINE_PRECONDITION_SQL = _study_sql("""
rows AS (
    SELECT s.study_id, v.total_portfolio AS total, v.proxy_A + v.proxy_B AS both_proxies
    FROM studies s JOIN valid v ON v.series_id = s.series_id AND v.date < s.launch_date
)
SELECT study_id, CAST(count(*) AS INTEGER) AS n_months, avg(total - both_proxies) AS mean_gap,
       avg(CASE WHEN both_proxies <> 0 THEN total / both_proxies END) AS mean_ratio,
       max(abs(total - both_proxies)) AS max_abs_gap
FROM rows GROUP BY study_id
""")

VALIDATE_STUDIES_SQL = _study_sql("""
pre_counts AS (
    SELECT s.study_id, count(*) AS n
    FROM studies s JOIN valid v ON v.series_id = s.series_id AND v.date < s.launch_date
    GROUP BY s.study_id
)
SELECT s.study_id, s.series_id, CAST(coalesce(p.n, 0) AS INTEGER) AS n_pre_launch,
       CASE WHEN vs.series_id IS NULL THEN 'no_series'
            WHEN len(s.sku_names) <> len(s.proxy_cols) THEN 'sku_count'
            WHEN list_bool_or(list_transform(s.proxy_cols, lambda p: p IS NULL OR p NOT IN ('proxy_A', 'proxy_B')))
                THEN 'bad_proxy'
            WHEN s.burnin >= s.niter THEN 'burnin'
            WHEN s.first_analysis_month > s.latest_analysis_month THEN 'range'
            WHEN coalesce(p.n, 0) < s.backtest_min_train + s.backtest_horizon THEN 'too_few_pre_launch'
       END AS error
FROM studies s LEFT JOIN valid_series vs USING (series_id) LEFT JOIN pre_counts p USING (study_id)
""")
