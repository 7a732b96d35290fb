"""In-sample fit quality of every fitted window, and its grade."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from launchlift import settings as S
from launchlift.functions.columns import r2_grade as grade_expr
from launchlift.operators.windows import WINDOW_KEY


def in_sample_r2(fitted_hl: DataFrame, windows: DataFrame, valid: DataFrame) -> DataFrame:
    """``1 - SSres / SStot`` per window and target over the fitted months; NULL when SStot is 0."""
    w = windows.select(*WINDOW_KEY, "series_id")
    p = valid.select("series_id", "date", "proxy_A", "proxy_B")
    j = fitted_hl.join(w, WINDOW_KEY).join(p, ["series_id", "date"])
    y = F.when(F.col("grp") == "proxy_A", F.col("proxy_A")).otherwise(F.col("proxy_B"))
    j = j.withColumn("y", y)
    agg = j.groupBy(*WINDOW_KEY, "grp").agg(
        F.count(F.lit(1)).cast("int").alias("n_months"),
        F.sum((F.col("y") - F.col("fitted")) ** 2).alias("ss_res"),
        (F.var_pop("y") * F.count(F.lit(1))).alias("ss_tot"),
    )
    r2 = F.when(F.col("ss_tot") == 0, F.lit(None).cast("double")).otherwise(1 - F.col("ss_res") / F.col("ss_tot"))
    return agg.select(*WINDOW_KEY, "grp", "n_months", r2.alias("r2"))


def r2_grade(r2: DataFrame) -> DataFrame:
    """Grade per target, and whether every target of the window has a defined R2 of at least 0.70."""
    ok = F.coalesce(~F.isnan("r2") & (F.col("r2") >= S.R2_WARNING), F.lit(False))
    w = Window.partitionBy(*WINDOW_KEY)
    return r2.select(
        *WINDOW_KEY, "grp", "r2", grade_expr(F.col("r2")).alias("grade"),
        (F.min(ok.cast("int")).over(w) == 1).alias("all_r2_ok"),
    )


R2_ROWS_SQL = """
paired AS (
    SELECT f.study_id, f.phase, f.window_end, f.grp, f.fitted,
           CASE f.grp WHEN 'proxy_A' THEN v.proxy_A ELSE v.proxy_B END AS y
    FROM fitted_hl f
    JOIN trimmed t ON t.study_id = f.study_id AND t.phase = f.phase AND t.train_end = f.window_end
    JOIN valid v ON v.series_id = t.series_id AND v.date = f.date
),
centred AS (SELECT *, y - avg(y) OVER (PARTITION BY study_id, phase, window_end, grp) AS dev FROM paired),
r2_rows AS (
    SELECT study_id, phase, window_end, grp, CAST(count(*) AS INTEGER) AS n_months,
           CASE WHEN sum(dev * dev) = 0 THEN NULL
                ELSE 1 - sum((y - fitted) * (y - fitted)) / sum(dev * dev) END AS r2
    FROM centred GROUP BY study_id, phase, window_end, grp
),
graded AS (
    SELECT *,
           CASE WHEN r2 IS NULL OR isnan(r2) THEN 'undefined' WHEN r2 < 0 THEN 'critical'
                WHEN r2 < 0.70 THEN 'warning' WHEN r2 < 0.85 THEN 'acceptable' ELSE 'good' END AS grade,
           bool_and(coalesce(NOT isnan(r2) AND r2 >= 0.70, false)) OVER (PARTITION BY study_id, phase, window_end)
               AS all_r2_ok
    FROM r2_rows
)"""


def _r2_sql(select: str) -> str:
    from launchlift.operators.sampler_runs import fitted_sql

    return fitted_sql(R2_ROWS_SQL + select)


# Reference SQL (DuckDB, over the delivered tables as views) of the in-sample R2 of
# delivered fits and its grades; the test suite compares the Spark results with it.
IN_SAMPLE_R2_SQL = _r2_sql("""
SELECT study_id, phase, window_end, grp, n_months, r2 FROM r2_rows
""")

R2_GRADE_SQL = _r2_sql("""
SELECT study_id, phase, window_end, grp, r2, grade, all_r2_ok FROM graded
""")
