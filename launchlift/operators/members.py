"""Member-level sales: deduplication, ingestion, restatements and panel building.

``member_sales`` is the largest table. Every step here is a keyed aggregation with a
map-side partial stage (``max_by`` for the current version of a line, ``sum`` for
member volumes), so a hot market or product is combined before it is shuffled. The
product master has a fixed size; per market and month a proxy group holds at most one
volume per product, which bounds every array built below.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchlift.functions.columns import array_median, is_month_start, month_span, trim_space
from launchlift.session import materialize

LINE_COLUMNS = ["line_id", "market_id", "month", "item_code", "outlet_code", "channel", "volume_hl", "loaded_at"]
PANEL_COLUMNS = ["market_id", "date", "proxy_A", "proxy_B", "control_market", "total_portfolio"]


# Volumes are summed as decimals with this scale: decimal addition is exact, so a
# sum does not depend on the order rows arrive in (partitioning, batches, streams).
SUM_TYPE = "decimal(38,12)"


def exact_sum(c):
    """Order-independent sum of a double column, returned as a double."""
    return F.sum(c.cast(SUM_TYPE)).cast("double")


def _valid_volume(c):
    return c.isNotNull() & ~F.isnan(c)


def dedupe_member_sales(sales: DataFrame) -> DataFrame:
    """One current version per ``line_id``.

    The latest ``loaded_at`` wins; among versions loaded at the same time the larger
    volume wins, NULL and NaN ranking lowest; the remaining columns break exact ties so
    the choice never depends on row order. Columns are returned unchanged.
    """
    vol = F.col("volume_hl")
    order = F.struct(
        F.col("loaded_at"),
        _valid_volume(vol).cast("int"),
        F.when(_valid_volume(vol), vol),
        F.col("market_id"), F.col("month"), F.col("item_code"), F.col("outlet_code"), F.col("channel"),
    )
    row = F.struct(*[F.col(c) for c in LINE_COLUMNS[1:]])
    return sales.groupBy("line_id").agg(F.max_by(row, order).alias("r")).select("line_id", "r.*")


def normalise_code(c):
    """Product codes ignore case and surrounding white space."""
    return F.upper(trim_space(c))


def classify_lines(current: DataFrame, products: DataFrame, markets: DataFrame) -> DataFrame:
    """Current lines with the normalised code and the first quarantine reason (NULL if clean).

    Reasons in order: ``null_code``, ``unknown_code``, ``unknown_market``,
    ``off_grid_month``, ``null_volume``. Negative and very large volumes are kept.
    """
    prods = products.select(normalise_code(F.col("item_code")).alias("code")).distinct().withColumn("known_code", F.lit(True))
    mkts = markets.select("market_id").distinct().withColumn("known_market", F.lit(True))
    j = (
        current.withColumn("code", normalise_code(F.col("item_code")))
        .join(prods, "code", "left")
        .join(mkts, "market_id", "left")
    )
    reason = (
        F.when(F.col("item_code").isNull(), F.lit("null_code"))
        .when(F.col("known_code").isNull(), F.lit("unknown_code"))
        .when(F.col("known_market").isNull(), F.lit("unknown_market"))
        .when(F.col("month").isNull() | ~is_month_start(F.col("month")), F.lit("off_grid_month"))
        .when(~_valid_volume(F.col("volume_hl")), F.lit("null_volume"))
    )
    return j.select(
        "line_id", "market_id", "month", F.col("code").alias("item_code"), "outlet_code", "channel",
        "volume_hl", "loaded_at", F.col("item_code").alias("raw_item_code"), reason.alias("reason"),
    )


def clean_lines(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull()).select(*LINE_COLUMNS)


def quarantined_lines(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select(
        "line_id", "market_id", "month", F.col("raw_item_code").alias("item_code"), "outlet_code",
        "channel", "volume_hl", "loaded_at", "reason",
    )


def latest_portfolio_totals(totals: DataFrame) -> DataFrame:
    """Latest restatement of every market and month: highest revision, then latest report.

    A NULL total of the latest revision is kept rather than replaced by an earlier one.
    Idempotent: applying it to its own output gives the same rows.
    """
    order = F.struct(F.col("revision"), F.col("reported_at"), F.col("total_hl").isNotNull(), F.col("total_hl"))
    row = F.struct("total_hl", "revision", "reported_at")
    return totals.groupBy("market_id", "month").agg(F.max_by(row, order).alias("r")).select(
        "market_id", "month", "r.total_hl", "r.revision", "r.reported_at"
    )


def member_volumes(current: DataFrame, products: DataFrame) -> DataFrame:
    """Volume per market, month and product, summed over outlets and channels.

    Only lines with a known code, a usable volume and a first-of-month month count.
    """
    prods = products.select(
        normalise_code(F.col("item_code")).alias("item_code"), "proxy_group"
    ).dropDuplicates(["item_code"])
    lines = current.where(
        F.col("item_code").isNotNull() & _valid_volume(F.col("volume_hl")) & is_month_start(F.col("month"))
    ).select("market_id", "month", normalise_code(F.col("item_code")).alias("item_code"), "volume_hl")
    mv = lines.groupBy("market_id", "month", "item_code").agg(exact_sum(F.col("volume_hl")).alias("volume"))
    return mv.join(prods, "item_code")


def _panel_frame(mv: DataFrame, markets: DataFrame, totals: DataFrame) -> tuple[DataFrame, DataFrame]:
    studied = markets.where(F.col("kind").isin("exposed", "national")).select("market_id", "control_market_id")
    spans = mv.groupBy("market_id").agg(F.min("month").alias("first"), F.max("month").alias("last"))
    grid = studied.join(spans, "market_id").select(
        "market_id", "control_market_id", F.explode(month_span(F.col("first"), F.col("last"))).alias("date")
    )
    market_month = mv.groupBy("market_id", "month").agg(exact_sum(F.col("volume")).alias("own"))
    control = market_month.select(
        F.col("market_id").alias("control_market_id"), F.col("month").alias("date"), F.col("own").alias("control_vol")
    )
    latest = latest_portfolio_totals(totals).select(
        "market_id", F.col("month").alias("date"), F.col("total_hl").alias("total_portfolio")
    )
    frame = (
        grid.join(control, ["control_market_id", "date"], "left")
        .join(latest, ["market_id", "date"], "left")
        .select(
            "market_id", "date",
            F.when(F.col("control_market_id").isNotNull(), F.coalesce("control_vol", F.lit(0.0))).alias("control_market"),
            "total_portfolio",
        )
    )
    members = mv.where(F.col("proxy_group").isin("A", "B"))
    n_items = members.groupBy("market_id", "proxy_group").agg(F.countDistinct("item_code").alias("n_items"))
    return frame, members.join(n_items, ["market_id", "proxy_group"])


def build_member_panel(current: DataFrame, products: DataFrame, markets: DataFrame, totals: DataFrame) -> DataFrame:
    """Monthly study panel of every exposed or national market, built from member sales.

    Proxies are medians over the group's products the market sold in any month, a
    product missing in a month counting as 0; the control is the paired control
    market's total member volume (0 when it sold nothing, NULL without a control); the
    total is the latest reported portfolio total. The volumes are computed once, as several
    columns are derived from them.
    """
    return panel_from_volumes(materialize(member_volumes(current, products)), markets, totals)


def panel_from_volumes(mv: DataFrame, markets: DataFrame, totals: DataFrame) -> DataFrame:
    """The member panel from volumes per market, month and product (see :func:`member_volumes`).

    ``mv`` must hold every month of each market in ``markets`` and of its control market.
    """
    frame, members = _panel_frame(mv, markets, totals)
    per = members.groupBy("market_id", "month", "proxy_group").agg(
        F.collect_list("volume").alias("vals"), F.max("n_items").alias("n_items")
    )
    full = F.array_sort(
        F.concat(F.col("vals"), F.array_repeat(F.lit(0.0), (F.col("n_items") - F.size("vals")).cast("int")))
    )
    med = per.select("market_id", F.col("month").alias("date"), "proxy_group", array_median(full).alias("med"))
    return _attach_medians(frame, med, members)


def _attach_medians(frame: DataFrame, med: DataFrame, members: DataFrame) -> DataFrame:
    wide = med.groupBy("market_id", "date").agg(
        F.first(F.when(F.col("proxy_group") == "A", F.col("med")), ignorenulls=True).alias("med_A"),
        F.first(F.when(F.col("proxy_group") == "B", F.col("med")), ignorenulls=True).alias("med_B"),
    )
    groups = members.groupBy("market_id").agg(
        F.max((F.col("proxy_group") == "A").cast("int")).alias("has_A"),
        F.max((F.col("proxy_group") == "B").cast("int")).alias("has_B"),
    )
    j = frame.join(wide, ["market_id", "date"], "left").join(groups, "market_id", "left")
    return j.select(
        "market_id", "date",
        F.when(F.col("has_A") == 1, F.coalesce("med_A", F.lit(0.0))).alias("proxy_A"),
        F.when(F.col("has_B") == 1, F.coalesce("med_B", F.lit(0.0))).alias("proxy_B"),
        "control_market", "total_portfolio",
    )


def approx_member_panel(
    current: DataFrame, products: DataFrame, markets: DataFrame, totals: DataFrame, accuracy: int = 10000
) -> DataFrame:
    """As :func:`build_member_panel`, with ``percentile_approx`` medians.

    The approximate median is always one of the member volumes (zeros of missing
    products included), with a rank error of at most ``n / accuracy``.
    """
    mv = materialize(member_volumes(current, products))
    frame, members = _panel_frame(mv, markets, totals)
    per = members.groupBy("market_id", "month", "proxy_group").agg(
        F.count(F.lit(1)).alias("n_present"), F.max("n_items").alias("n_items")
    )
    zeros = per.select(
        "market_id", "month", "proxy_group",
        F.explode(F.array_repeat(F.lit(0.0), (F.col("n_items") - F.col("n_present")).cast("int"))).alias("volume"),
    )
    vals = members.select("market_id", "month", "proxy_group", "volume").unionByName(zeros)
    med = vals.groupBy("market_id", "month", "proxy_group").agg(
        F.percentile_approx("volume", 0.5, accuracy).alias("med")
    ).withColumnRenamed("month", "date")
    return _attach_medians(frame, med, members)


# Reference SQL (DuckDB, over the delivered tables as views) stating what the member
# jobs return; the test suite compares the Spark results with it.
CURRENT_MEMBER_LINES_SQL = """
SELECT line_id, market_id, month, item_code, outlet_code, channel, volume_hl, loaded_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY line_id
        ORDER BY loaded_at DESC,
                 (volume_hl IS NOT NULL AND NOT isnan(volume_hl)) DESC,
                 CASE WHEN NOT isnan(volume_hl) THEN volume_hl END DESC NULLS LAST
    ) AS rn
    FROM member_sales
) WHERE rn = 1
"""

LATEST_PORTFOLIO_TOTALS_SQL = """
SELECT market_id, month, total_hl, revision, reported_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY market_id, month
        ORDER BY revision DESC, reported_at DESC, (total_hl IS NOT NULL) DESC, total_hl DESC NULLS LAST
    ) AS rn
    FROM (SELECT DISTINCT market_id, month, total_hl, revision, reported_at FROM portfolio_totals)
) WHERE rn = 1
"""

MEMBER_PANEL_SQL = f"""
WITH current AS ({CURRENT_MEMBER_LINES_SQL}),
latest AS ({LATEST_PORTFOLIO_TOTALS_SQL}),
prods AS (
    SELECT upper(regexp_replace(item_code, '^\\s+|\\s+$', '', 'g')) AS code, any_value(proxy_group) AS proxy_group
    FROM products GROUP BY 1
),
lines AS (
    SELECT c.market_id, c.month, p.code, p.proxy_group, c.volume_hl
    FROM current c JOIN prods p ON p.code = upper(regexp_replace(c.item_code, '^\\s+|\\s+$', '', 'g'))
    WHERE c.volume_hl IS NOT NULL AND NOT isnan(c.volume_hl) AND day(c.month) = 1
),
mv AS (
    SELECT market_id, month, code, any_value(proxy_group) AS proxy_group,
           CAST(sum(CAST(volume_hl AS DECIMAL(38, 12))) AS DOUBLE) AS volume
    FROM lines GROUP BY market_id, month, code
),
studied AS (SELECT market_id, control_market_id FROM markets WHERE kind IN ('exposed', 'national')),
spans AS (SELECT market_id, min(month) AS lo, max(month) AS hi FROM mv GROUP BY market_id),
grid AS (
    SELECT s.market_id, s.control_market_id,
           CAST(unnest(generate_series(sp.lo, sp.hi, INTERVAL 1 MONTH)) AS DATE) AS date
    FROM studied s JOIN spans sp USING (market_id)
),
market_month AS (
    SELECT market_id, month, CAST(sum(CAST(volume AS DECIMAL(38, 12))) AS DOUBLE) AS own FROM mv GROUP BY 1, 2
),
items AS (SELECT DISTINCT market_id, proxy_group, code FROM mv WHERE proxy_group IN ('A', 'B')),
cells AS (
    SELECT g.market_id, g.date, i.proxy_group, coalesce(m.volume, 0.0) AS v
    FROM grid g JOIN items i USING (market_id)
    LEFT JOIN mv m ON m.market_id = g.market_id AND m.month = g.date AND m.code = i.code
),
med AS (SELECT market_id, date, proxy_group, median(v) AS med FROM cells GROUP BY ALL)
SELECT g.market_id, g.date, a.med AS proxy_A, b.med AS proxy_B,
       CASE WHEN g.control_market_id IS NOT NULL THEN coalesce(c.own, 0.0) END AS control_market,
       t.total_hl AS total_portfolio
FROM grid g
LEFT JOIN med a ON a.market_id = g.market_id AND a.date = g.date AND a.proxy_group = 'A'
LEFT JOIN med b ON b.market_id = g.market_id AND b.date = g.date AND b.proxy_group = 'B'
LEFT JOIN market_month c ON c.market_id = g.control_market_id AND c.month = g.date
LEFT JOIN latest t ON t.market_id = g.market_id AND t.month = g.date
"""

CLEAN_MEMBER_LINES_SQL = f"""
WITH current AS ({CURRENT_MEMBER_LINES_SQL}),
codes AS (SELECT DISTINCT upper(regexp_replace(item_code, '^\\s+|\\s+$', '', 'g')) AS code FROM products),
normalised AS (
    SELECT c.*, upper(regexp_replace(c.item_code, '^\\s+|\\s+$', '', 'g')) AS code FROM current c
)
SELECT line_id, market_id, month, code AS item_code, outlet_code, channel, volume_hl, loaded_at
FROM normalised n
WHERE item_code IS NOT NULL
  AND code IN (SELECT code FROM codes)
  AND market_id IN (SELECT market_id FROM markets)
  AND month IS NOT NULL AND day(month) = 1
  AND volume_hl IS NOT NULL AND NOT isnan(volume_hl)
"""
