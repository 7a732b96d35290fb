"""The monthly impact table and its flat export form."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchlift.functions.columns import sorted_values

IMPACT_COLUMNS = [
    "study_id", "month", "train_start", "train_end", "n_train_months", "delta_mean", "delta_lower",
    "delta_upper", "prob_positive", "vcf_mean", "actual_mean", "coherence_err", "all_r2_ok",
    "delta_inno", "shares", "group_r2",
]

WIDE_COLUMNS = [
    "study_id", "month", "month_label", "train_start", "train_end", "n_train_months", "delta_mean",
    "delta_lower", "delta_upper", "prob_positive", "vcf_mean", "actual_mean", "coherence_err",
    "all_r2_ok", "delta_sku_1", "share_sku_1", "delta_sku_2", "share_sku_2", "r2_proxy_A", "r2_proxy_B",
]


def impact_table(lift, windows, coherence, grades, alloc, studies) -> DataFrame:
    """One row per study and month with window bounds, lift, and ordered arrays.

    ``delta_inno`` and ``shares`` follow the products' configured order; ``group_r2``
    follows the configured target order. Months whose product lifts do not add up to
    the mean lift are dropped.
    """
    w = windows.where(F.col("phase") == "impact").select(
        "study_id", "window_end", "train_start", "train_end", F.col("n_train").alias("n_train_months")
    )
    g = grades.where(F.col("phase") == "impact").groupBy("study_id", "window_end").agg(
        F.map_from_entries(F.collect_list(F.struct("grp", "r2"))).alias("r2_by_grp"),
        F.bool_and("all_r2_ok").alias("all_r2_ok"),
    )
    a = alloc.groupBy("study_id", "month").agg(
        F.collect_list(F.struct("sku_pos", "delta", "share")).alias("parts")
    )
    j = (
        lift.join(w, ["study_id", "window_end"])
        .join(coherence.where("coherent"), ["study_id", "month"])
        .join(g, ["study_id", "window_end"])
        .join(a, ["study_id", "month"])
        .join(studies.select("study_id", "proxy_cols"), "study_id")
    )
    return j.select(
        "study_id", "month", "train_start", "train_end", "n_train_months", "delta_mean",
        "delta_lower", "delta_upper", "prob_positive", "vcf_mean", "actual_mean", "coherence_err",
        "all_r2_ok",
        sorted_values(F.transform("parts", lambda s: F.struct(s["sku_pos"], s["delta"].alias("v"))), "v").alias("delta_inno"),
        sorted_values(F.transform("parts", lambda s: F.struct(s["sku_pos"], s["share"].alias("v"))), "v").alias("shares"),
        F.transform("proxy_cols", lambda p: F.col("r2_by_grp")[p]).alias("group_r2"),
        F.col("r2_by_grp")["proxy_A"].alias("r2_proxy_A"),
        F.col("r2_by_grp")["proxy_B"].alias("r2_proxy_B"),
    )


def impact_wide(table: DataFrame) -> DataFrame:
    """Arrays spread into one column per product and target; ``month_label`` like 'Sep 2023'."""
    return table.select(
        "study_id", "month", F.date_format("month", "MMM yyyy").alias("month_label"),
        "train_start", "train_end", "n_train_months", "delta_mean", "delta_lower", "delta_upper",
        "prob_positive", "vcf_mean", "actual_mean", "coherence_err", "all_r2_ok",
        F.get("delta_inno", 0).alias("delta_sku_1"), F.get("shares", 0).alias("share_sku_1"),
        F.get("delta_inno", 1).alias("delta_sku_2"), F.get("shares", 1).alias("share_sku_2"),
        "r2_proxy_A", "r2_proxy_B",
    )


def _impact_sql(select: str) -> str:
    from launchlift.operators.attribution import _RESIDUAL_CTES
    from launchlift.operators.fit_quality import R2_ROWS_SQL
    from launchlift.operators.lift import LIFT_ROWS_SQL
    from launchlift.operators.sampler_runs import fitted_sql

    return fitted_sql(_RESIDUAL_CTES + "," + LIFT_ROWS_SQL + "," + R2_ROWS_SQL + """,
prods AS (
    SELECT study_id, proxy_cols, unnest(sku_names) AS sku, unnest(generate_series(1, len(sku_names))) AS sku_pos
    FROM studies
),
shares AS (
    SELECT l.study_id, l.month, p.sku, CAST(p.sku_pos AS INTEGER) AS sku_pos, l.delta_mean, x.weight,
           x.weight * l.delta_mean AS delta,
           CASE WHEN abs(l.delta_mean) < 1e-6 THEN x.weight ELSE x.weight * l.delta_mean / l.delta_mean END AS share
    FROM lift_rows l
    JOIN weights w ON w.study_id = l.study_id AND w.window_end = l.window_end
    JOIN prods p ON p.study_id = l.study_id,
    LATERAL (SELECT CASE p.proxy_cols[p.sku_pos] WHEN 'proxy_A' THEN w.weight_A
                                                 WHEN 'proxy_B' THEN 1 - w.weight_A END AS weight) x
),
coherence AS (
    SELECT study_id, month, abs(sum(delta) - any_value(delta_mean)) AS coherence_err FROM shares GROUP BY 1, 2
),
window_r2 AS (
    SELECT study_id, window_end, bool_and(all_r2_ok) AS all_r2_ok,
           any_value(r2) FILTER (WHERE grp = 'proxy_A') AS r2_a, any_value(r2) FILTER (WHERE grp = 'proxy_B') AS r2_b
    FROM graded WHERE phase = 'impact' GROUP BY study_id, window_end
),
impact AS (
    SELECT l.study_id, l.month, t.train_start, t.train_end, t.n_train AS n_train_months, l.delta_mean,
           l.delta_lower, l.delta_upper, l.prob_positive, l.vcf_mean, l.actual_mean, c.coherence_err,
           g.all_r2_ok,
           (SELECT list(x.delta ORDER BY x.sku_pos) FROM shares x WHERE x.study_id = l.study_id AND x.month = l.month)
               AS delta_inno,
           (SELECT list(x.share ORDER BY x.sku_pos) FROM shares x WHERE x.study_id = l.study_id AND x.month = l.month)
               AS shares,
           list_transform(s.proxy_cols, lambda p: CASE p WHEN 'proxy_A' THEN g.r2_a WHEN 'proxy_B' THEN g.r2_b END)
               AS group_r2,
           g.r2_a, g.r2_b
    FROM lift_rows l
    JOIN trimmed t ON t.study_id = l.study_id AND t.phase = 'impact' AND t.train_end = l.window_end
    JOIN coherence c ON c.study_id = l.study_id AND c.month = l.month AND c.coherence_err < 0.01
    JOIN window_r2 g ON g.study_id = l.study_id AND g.window_end = l.window_end
    JOIN studies s ON s.study_id = l.study_id
    WHERE EXISTS (SELECT 1 FROM shares x WHERE x.study_id = l.study_id AND x.month = l.month)
)
""" + select, clean=True)


# Reference SQL (DuckDB, over the delivered tables as views) of the impact table, its
# flat export and the impact report tables from delivered draws and fits; the test
# suite compares the Spark results with it.
IMPACT_TABLE_SQL = _impact_sql("""
SELECT study_id, month, train_start, train_end, n_train_months, delta_mean, delta_lower, delta_upper, prob_positive,
       vcf_mean, actual_mean, coherence_err, all_r2_ok, delta_inno, shares, group_r2
FROM impact
""")

IMPACT_WIDE_SQL = _impact_sql("""
SELECT study_id, month, strftime(month, '%b %Y') AS month_label, train_start, train_end, n_train_months,
       delta_mean, delta_lower, delta_upper, prob_positive, vcf_mean, actual_mean, coherence_err, all_r2_ok,
       delta_inno[1] AS delta_sku_1, shares[1] AS share_sku_1, delta_inno[2] AS delta_sku_2, shares[2] AS share_sku_2,
       r2_a AS r2_proxy_A, r2_b AS r2_proxy_B
FROM impact
""")

REPORT_LIFT_SQL = _impact_sql("""
SELECT study_id, month, delta_mean, delta_lower, delta_upper, delta_lower > 0 AS above_zero FROM impact
""")

REPORT_ATTRIBUTION_SQL = _impact_sql("""
SELECT x.study_id, x.month, x.sku_pos, x.sku, x.delta,
       coalesce(sum(x.delta) OVER (PARTITION BY x.study_id, x.month ORDER BY x.sku_pos
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS base,
       coalesce(sum(x.delta) OVER (PARTITION BY x.study_id, x.month ORDER BY x.sku_pos
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + x.delta AS top
FROM shares x WHERE (x.study_id, x.month) IN (SELECT study_id, month FROM impact)
""")

REPORT_FIT_QUALITY_SQL = _impact_sql("""
SELECT i.study_id, i.month, g.grp, g.r2, g.grade
FROM impact i JOIN graded g
  ON g.study_id = i.study_id AND g.phase = 'impact' AND g.window_end = CAST(i.month - INTERVAL 1 MONTH AS DATE)
""")

MONTHLY_REFRESH_SQL = IMPACT_WIDE_SQL + """
WHERE month = (SELECT max(forecast_month) FROM sampler_draws WHERE phase = 'impact')
"""
