"""Validation of delivered monthly panels.

A panel holds one row per series and month with two proxy series, a control market and
the actual total. Validation never stops the whole input for one bad series: every
finding becomes a row of ``panel_issues`` and only series without an error finding
reach ``prepare_panel``. All checks are aggregations keyed by ``series_id``; map-side
partial aggregation collapses repeated rows before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from launchlift import settings as S
from launchlift.functions.columns import is_month_start, month_span, parse_month_text

RAW_COLUMNS = ("series_id", "series_label", "date_text", "proxy_A", "proxy_B", "control_market", "total_portfolio")

ISSUE_COLUMNS = ["series_id", "rule", "subject", "severity", "observed"]
ERROR_RULES = (
    "unparseable_date",
    "off_grid_date",
    "missing_month",
    "conflicting_month",
    "null_value",
    "nan_value",
    "low_variance",
)


def parse_panel(panel: DataFrame) -> DataFrame:
    """Keep the delivered date text as ``date_text`` and add the parsed ``date``.

    Text dates are parsed by :func:`parse_month_text`; a panel whose ``date`` is already
    a date column (for example one built from member sales) is taken as it is.
    """
    dtype = panel.schema["date"].dataType
    if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        text = F.date_format(F.col("date"), "yyyy-MM-dd")
    else:
        text = F.col("date").cast("string")
    cols = [c for c in panel.columns if c != "date"]
    if "series_label" not in cols:
        panel = panel.withColumn("series_label", F.lit(None).cast("string"))
    out = panel.withColumn("date_text", text)
    return out.withColumn("date", parse_month_text(F.col("date_text"))).select(
        *RAW_COLUMNS, "date"
    )


def distinct_rows(parsed: DataFrame) -> DataFrame:
    """Rows equal in all delivered columns collapsed to one, with their copy count.

    The result is hash-partitioned by ``series_id``; every later check groups by keys
    that include ``series_id``, so this is the only exchange of the validation.
    """
    if "n_copies" in parsed.columns:
        return parsed
    return (
        parsed.repartition("series_id")
        .groupBy(*RAW_COLUMNS, "date")
        .agg(F.count(F.lit(1)).alias("n_copies"))
    )


def _measures_long(df: DataFrame, variables) -> DataFrame:
    stack = ", ".join(f"'{v}', `{v}`" for v in variables)
    return df.select(
        "series_id", "n_copies", F.expr(f"stack({len(variables)}, {stack}) as (variable, value)")
    )


def variance_screen(parsed: DataFrame) -> DataFrame:
    """Sample standard deviation of each proxy and the control over a series' history.

    Rows equal in all columns count once; NULL and NaN values are left out. A variable
    with fewer than two values has a NULL deviation and is rejected, as is one below
    the variance floor. The actual total is not screened.
    """
    long = _measures_long(distinct_rows(parsed), S.SCREENED)
    good = F.col("value").isNotNull() & ~F.isnan("value")
    return long.groupBy("series_id", "variable").agg(
        F.count_if(good).alias("n_values"),
        F.stddev_samp(F.when(good, F.col("value"))).alias("std_dev"),
    ).withColumn(
        "rejected", F.col("std_dev").isNull() | (F.col("std_dev") < F.lit(S.MIN_STD))
    )


def missing_months(parsed: DataFrame) -> DataFrame:
    """Month starts absent between a series' first and last observed month start.

    Per series, the observed month starts (at most one per month) are removed from the
    month range; one aggregation keyed by ``series_id``, no join.
    """
    d = distinct_rows(parsed)
    starts = d.where(F.col("date").isNotNull() & is_month_start(F.col("date")))
    per = starts.groupBy("series_id").agg(
        F.min("date").alias("first"), F.max("date").alias("last"),
        F.collect_set("date").alias("seen"),
    )
    return per.select(
        "series_id",
        F.explode(F.array_except(month_span(F.col("first"), F.col("last")), F.col("seen"))).alias("month"),
    )


def off_grid_dates(parsed: DataFrame) -> DataFrame:
    """Parsed dates that are not the first of a month, with the rows carrying them."""
    return (
        distinct_rows(parsed)
        .where(F.col("date").isNotNull() & ~is_month_start(F.col("date")))
        .groupBy("series_id", "date")
        .agg(F.sum("n_copies").alias("n_rows"))
    )


def first_calendar_issues(parsed: DataFrame, limit: int = 5) -> DataFrame:
    """The earliest ``limit`` missing months and off-grid dates of each series."""
    both = missing_months(parsed).select(
        "series_id", F.lit("missing_month").alias("rule"), F.col("month").alias("date")
    ).unionByName(
        off_grid_dates(parsed).select("series_id", F.lit("off_grid_date").alias("rule"), "date")
    )
    w = Window.partitionBy("series_id", "rule").orderBy("date")
    return (
        both.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= limit)
        .select("series_id", "rule", "rank", "date")
    )


def panel_issues(parsed: DataFrame) -> DataFrame:
    """Every data-quality finding of a parsed panel, one row per series, rule and subject.

    Rules: ``unparseable_date``, ``off_grid_date``, ``missing_month``,
    ``duplicate_month`` (a warning: identical re-deliveries), ``conflicting_month``,
    ``null_value``, ``nan_value`` and ``low_variance``. ``observed`` counts the delivered
    rows concerned, or is the standard deviation for ``low_variance``.
    """
    d = distinct_rows(parsed)
    unparseable = (
        d.where(F.col("date").isNull())
        .groupBy("series_id", F.coalesce(F.col("date_text"), F.lit("NULL")).alias("subject"))
        .agg(F.sum("n_copies").cast("double").alias("observed"))
        .withColumn("rule", F.lit("unparseable_date"))
    )
    off_grid = off_grid_dates(d).select(
        "series_id",
        F.date_format("date", "yyyy-MM-dd").alias("subject"),
        F.col("n_rows").cast("double").alias("observed"),
        F.lit("off_grid_date").alias("rule"),
    )
    missing = missing_months(d).select(
        "series_id",
        F.date_format("month", "yyyy-MM-dd").alias("subject"),
        F.lit(0.0).alias("observed"),
        F.lit("missing_month").alias("rule"),
    )
    per_month = (
        d.where(F.col("date").isNotNull())
        .groupBy("series_id", "date")
        .agg(
            F.count(F.lit(1)).alias("n_distinct"),
            F.sum("n_copies").alias("n_rows"),
            F.max("n_copies").alias("max_copies"),
        )
    )
    month_subject = F.date_format("date", "yyyy-MM-dd").alias("subject")
    duplicate = per_month.where(F.col("max_copies") >= 2).select(
        "series_id", month_subject, F.col("n_rows").cast("double").alias("observed"),
        F.lit("duplicate_month").alias("rule"),
    )
    conflicting = per_month.where(F.col("n_distinct") >= 2).select(
        "series_id", month_subject, F.col("n_rows").cast("double").alias("observed"),
        F.lit("conflicting_month").alias("rule"),
    )
    long = _measures_long(d, S.MEASURES)
    counts = long.groupBy("series_id", "variable").agg(
        F.sum(F.when(F.col("value").isNull(), F.col("n_copies")).otherwise(0)).alias("n_null"),
        F.sum(F.when(F.isnan("value"), F.col("n_copies")).otherwise(0)).alias("n_nan"),
    )
    nulls = counts.where(F.col("n_null") > 0).select(
        "series_id", F.col("variable").alias("subject"),
        F.col("n_null").cast("double").alias("observed"), F.lit("null_value").alias("rule"),
    )
    nans = counts.where(F.col("n_nan") > 0).select(
        "series_id", F.col("variable").alias("subject"),
        F.col("n_nan").cast("double").alias("observed"), F.lit("nan_value").alias("rule"),
    )
    low = variance_screen(d).where("rejected").select(
        "series_id", F.col("variable").alias("subject"),
        F.col("std_dev").alias("observed"), F.lit("low_variance").alias("rule"),
    )
    parts = [unparseable, off_grid, missing, duplicate, conflicting, nulls, nans, low]
    out = parts[0].select("series_id", "rule", "subject", "observed")
    for p in parts[1:]:
        out = out.unionByName(p.select("series_id", "rule", "subject", "observed"))
    return out.withColumn(
        "severity",
        F.when(F.col("rule") == "duplicate_month", F.lit("warning")).otherwise(F.lit("error")),
    ).select(*ISSUE_COLUMNS)


def rejected_series(issues: DataFrame) -> DataFrame:
    return issues.where(F.col("severity") == "error").select("series_id").distinct()


def prepare_panel(parsed: DataFrame, issues: DataFrame | None = None) -> DataFrame:
    """The clean rows of every series without an error finding, indexed by month.

    Repeated identical rows count once. ``row_index`` numbers a series' months from 0
    in date order; the series label is dropped.
    """
    if issues is None:
        issues = panel_issues(parsed)
    kept = distinct_rows(parsed).join(rejected_series(issues), "series_id", "left_anti")
    return with_row_index(kept)


def with_row_index(rows: DataFrame) -> DataFrame:
    """Rows of clean series with their months numbered from 0."""
    w = Window.partitionBy("series_id").orderBy("date")
    return rows.select(
        "series_id",
        "date",
        (F.row_number().over(w) - 1).cast("int").alias("row_index"),
        *S.MEASURES,
    )


def panel_profile(valid: DataFrame) -> DataFrame:
    """Row count and first and last month of every validated series."""
    return valid.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("date").alias("first_month"),
        F.max("date").alias("last_month"),
    )


def chronological_index(valid: DataFrame) -> DataFrame:
    return valid.select("series_id", "date", "row_index")


# Reference SQL (DuckDB, over the delivered tables as views) stating what the panel
# checks return; the test suite compares the Spark results with it.
PARSED_PANEL_SQL = r"""
parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(date_text, '\d{4}-\d{2}-\d{2}( 00:00:00)?')
             THEN CAST(try_strptime(substr(date_text, 1, 10), '%Y-%m-%d') AS DATE) END AS d
    FROM (SELECT *, regexp_replace(date, '^\s+|\s+$', '', 'g') AS date_text FROM monthly_panel)
)"""

MISSING_MONTHS_SQL = f"""
WITH {PARSED_PANEL_SQL},
starts AS (SELECT DISTINCT series_id, d FROM parsed WHERE d IS NOT NULL AND day(d) = 1),
spans AS (SELECT series_id, min(d) AS lo, max(d) AS hi FROM starts GROUP BY series_id),
months AS (
    SELECT series_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM spans
)
SELECT m.series_id, m.month FROM months m
WHERE NOT EXISTS (SELECT 1 FROM starts s WHERE s.series_id = m.series_id AND s.d = m.month)
"""

OFF_GRID_DATES_SQL = f"""
WITH {PARSED_PANEL_SQL}
SELECT series_id, d AS date, count(*) AS n_rows
FROM parsed WHERE d IS NOT NULL AND day(d) <> 1
GROUP BY series_id, d
"""

VARIANCE_SCREEN_SQL = """
WITH rows AS (SELECT DISTINCT * FROM monthly_panel),
long AS (
    SELECT series_id, 'proxy_A' AS variable, proxy_A AS value FROM rows
    UNION ALL SELECT series_id, 'proxy_B', proxy_B FROM rows
    UNION ALL SELECT series_id, 'control_market', control_market FROM rows
),
good AS (SELECT series_id, variable, CASE WHEN NOT isnan(value) THEN value END AS value FROM long)
SELECT series_id, variable, count(value) AS n_values, stddev_samp(value) AS std_dev,
       coalesce(stddev_samp(value) < 1e-6, true) AS rejected
FROM good GROUP BY series_id, variable
"""

PANEL_CHECKS_SQL = f"""
{PARSED_PANEL_SQL},
distinct_rows AS (
    SELECT series_id, series_label, date AS raw_date, d, proxy_A, proxy_B, control_market, total_portfolio,
           count(*) AS n_copies
    FROM parsed GROUP BY ALL
),
starts AS (SELECT DISTINCT series_id, d FROM distinct_rows WHERE d IS NOT NULL AND day(d) = 1),
spans AS (SELECT series_id, min(d) AS lo, max(d) AS hi FROM starts GROUP BY series_id),
months AS (
    SELECT series_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM spans
),
per_month AS (
    SELECT series_id, d, count(*) AS n_distinct, sum(n_copies) AS n_rows, max(n_copies) AS max_copies
    FROM distinct_rows WHERE d IS NOT NULL GROUP BY series_id, d
),
long AS (
    SELECT series_id, n_copies, 'proxy_A' AS variable, proxy_A AS value FROM distinct_rows
    UNION ALL SELECT series_id, n_copies, 'proxy_B', proxy_B FROM distinct_rows
    UNION ALL SELECT series_id, n_copies, 'control_market', control_market FROM distinct_rows
    UNION ALL SELECT series_id, n_copies, 'total_portfolio', total_portfolio FROM distinct_rows
),
screen AS (
    SELECT series_id, variable, stddev_samp(CASE WHEN NOT isnan(value) THEN value END) AS sd
    FROM long WHERE variable <> 'total_portfolio' GROUP BY series_id, variable
),
findings AS (
    SELECT series_id, 'unparseable_date' AS rule, coalesce(raw_date, 'NULL') AS subject,
           CAST(sum(n_copies) AS DOUBLE) AS observed
    FROM distinct_rows WHERE d IS NULL GROUP BY 1, 2, 3
    UNION ALL
    SELECT series_id, 'off_grid_date', strftime(d, '%Y-%m-%d'), CAST(sum(n_copies) AS DOUBLE)
    FROM distinct_rows WHERE d IS NOT NULL AND day(d) <> 1 GROUP BY 1, 2, 3
    UNION ALL
    SELECT m.series_id, 'missing_month', strftime(m.month, '%Y-%m-%d'), 0.0 FROM months m
    WHERE NOT EXISTS (SELECT 1 FROM starts s WHERE s.series_id = m.series_id AND s.d = m.month)
    UNION ALL
    SELECT series_id, 'duplicate_month', strftime(d, '%Y-%m-%d'), CAST(n_rows AS DOUBLE)
    FROM per_month WHERE max_copies >= 2
    UNION ALL
    SELECT series_id, 'conflicting_month', strftime(d, '%Y-%m-%d'), CAST(n_rows AS DOUBLE)
    FROM per_month WHERE n_distinct >= 2
    UNION ALL
    SELECT series_id, 'null_value', variable, CAST(sum(n_copies) AS DOUBLE)
    FROM long WHERE value IS NULL GROUP BY 1, 2, 3
    UNION ALL
    SELECT series_id, 'nan_value', variable, CAST(sum(n_copies) AS DOUBLE)
    FROM long WHERE isnan(value) GROUP BY 1, 2, 3
    UNION ALL
    SELECT series_id, 'low_variance', variable, sd FROM screen WHERE sd IS NULL OR sd < 1e-6
),
issues AS (
    SELECT series_id, rule, subject,
           CASE WHEN rule = 'duplicate_month' THEN 'warning' ELSE 'error' END AS severity, observed
    FROM findings
)"""

PANEL_ISSUES_SQL = f"""
WITH {PANEL_CHECKS_SQL}
SELECT series_id, rule, subject, severity, observed FROM issues
"""

PREPARE_PANEL_SQL = f"""
WITH {PANEL_CHECKS_SQL},
kept AS (
    SELECT * FROM distinct_rows
    WHERE series_id NOT IN (SELECT series_id FROM issues WHERE severity = 'error')
)
SELECT series_id, d AS date, CAST(row_number() OVER (PARTITION BY series_id ORDER BY d) - 1 AS INTEGER) AS row_index,
       proxy_A, proxy_B, control_market, total_portfolio
FROM kept
"""

PANEL_PROFILE_SQL = f"""
WITH valid AS ({PREPARE_PANEL_SQL})
SELECT series_id, count(*) AS n_rows, min(date) AS first_month, max(date) AS last_month
FROM valid GROUP BY series_id
"""

CHRONOLOGICAL_INDEX_SQL = f"""
WITH valid AS ({PREPARE_PANEL_SQL})
SELECT series_id, date, row_index FROM valid
"""

FIRST_CALENDAR_ISSUES_SQL = f"""
WITH {PANEL_CHECKS_SQL},
dated AS (
    SELECT series_id, rule, CAST(strptime(subject, '%Y-%m-%d') AS DATE) AS date FROM issues
    WHERE rule IN ('missing_month', 'off_grid_date')
),
ranked AS (
    SELECT series_id, rule, CAST(row_number() OVER (PARTITION BY series_id, rule ORDER BY date) AS INTEGER) AS rank, date
    FROM dated
)
SELECT series_id, rule, rank, date FROM ranked WHERE rank <= 5
"""


def with_valid_panel(body: str) -> str:
    """A query over the validated panel: ``valid`` and ``valid_series`` precede ``body``."""
    return f"""
WITH {PANEL_CHECKS_SQL},
valid AS (
    SELECT series_id, d AS date, CAST(row_number() OVER (PARTITION BY series_id ORDER BY d) - 1 AS INTEGER) AS row_index,
           proxy_A, proxy_B, control_market, total_portfolio FROM distinct_rows
    WHERE series_id NOT IN (SELECT series_id FROM issues WHERE severity = 'error')
),
valid_series AS (SELECT DISTINCT series_id FROM valid),
{body}"""


INGESTED_PANEL_SQL = f"""
WITH valid AS ({PREPARE_PANEL_SQL})
SELECT series_id, date, proxy_A, proxy_B, control_market, total_portfolio FROM valid
"""
