"""What member sales say about a market's lift: lines in a wrong unit, where new products' volume came
from, and the lift of whole areas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchlift.functions.columns import array_mean, array_quantile, share_above
from launchlift.operators.forecast import MARKET_LIFT_SQL
from launchlift.operators.members import CLEAN_MEMBER_LINES_SQL, exact_sum, normalise_code

#: A line reported in a wrong unit is 100 times too large; halfway there on a ratio scale it counts as one.
SLIP_FACTOR = 100
SLIP_LIMIT = 10


def with_typical_volume(clean: DataFrame) -> DataFrame:
    """Clean lines with ``typical_hl``, the median absolute volume of their market, outlet and product, and ``is_slip``."""
    key = ["market_id", "outlet_code", "item_code"]
    typical = clean.groupBy(*key).agg(F.median(F.abs("volume_hl")).alias("typical_hl"))
    slip = (F.col("typical_hl") > 0) & (F.abs("volume_hl") > SLIP_LIMIT * F.col("typical_hl"))
    return clean.join(typical, key).withColumn("is_slip", slip)


def corrected_volume(marked: DataFrame) -> DataFrame:
    """The lines of :func:`with_typical_volume` with their own columns, slips in the right unit."""
    volume = F.when(F.col("is_slip"), F.col("volume_hl") / SLIP_FACTOR).otherwise(F.col("volume_hl"))
    return marked.withColumn("volume_hl", volume).drop("typical_hl", "is_slip")


def incremental_share(clean: DataFrame, products: DataFrame, lift: DataFrame) -> DataFrame:
    """How much of the new products' volume was additional in each market, over the months with a lift.

    ``lift`` has ``market_id, month, delta_mean``. What isn't additional was taken from existing
    products. Markets that sold no new product in those months have no row.
    """
    new = products.where("is_innovation").select(normalise_code(F.col("item_code")).alias("item_code")).distinct()
    sold = clean.join(new, "item_code", "left_semi").groupBy("market_id", "month").agg(exact_sum(F.col("volume_hl")).alias("new_hl"))
    per = lift.join(sold, ["market_id", "month"], "left").groupBy("market_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_months"), exact_sum(F.col("new_hl")).alias("new_hl"), F.sum("delta_mean").alias("lift_hl")
    )
    additional = F.when(F.col("new_hl") != 0, 100 * F.col("lift_hl") / F.col("new_hl"))
    return per.where(F.col("new_hl").isNotNull()).select(
        "market_id", "n_months", "new_hl", "lift_hl", (F.col("new_hl") - F.col("lift_hl")).alias("displaced_hl"), additional.alias("incremental_pct")
    )


def area_lift(lift: DataFrame, markets: DataFrame, ci_level: float = 0.8) -> DataFrame:
    """Monthly lift of all markets, by country and by region, with intervals that keep what markets have in common.

    ``lift`` has ``market_id, month, lift``: a draw for each training month, the last one at the end. An
    area's draws are the sums of its markets' draws of the same training month, as far back as all have
    one, so what moved all markets in a month isn't averaged away. Markets without a region form an
    area of their country.
    """
    none = F.lit(None).cast("string")
    areas = F.array(
        F.struct(F.lit("all").alias("level"), none.alias("country_code"), none.alias("region")),
        F.struct(F.lit("country").alias("level"), F.col("country_code"), none.alias("region")),
        F.struct(F.lit("region").alias("level"), F.col("country_code"), F.col("region")),
    )
    own = lift.join(markets.select("market_id", "country_code", "region"), "market_id")
    own = own.select("month", F.explode(areas).alias("area"), array_mean(F.col("lift")).alias("mean"), F.reverse("lift").alias("lift"))
    area = ["level", "country_code", "region", "month"]
    draws = own.select("area.*", "month", "mean", F.posexplode("lift").alias("back", "draw"))
    sums = draws.groupBy(*area, "back").agg(F.count(F.lit(1)).alias("n"), F.sum("draw").alias("draw"), F.sum("mean").alias("mean"))
    # Every market has the latest draw, so that one counts them.
    latest = lambda c: F.max(F.when(F.col("back") == 0, F.col(c)))
    found = sums.groupBy(*area).agg(latest("n").alias("n_markets"), latest("mean").alias("delta_mean"), F.collect_list(F.struct("n", "draw")).alias("draws"))
    shared = F.filter("draws", lambda d: d["n"] == F.col("n_markets"))
    found = found.withColumn("draws", F.array_sort(F.transform(shared, lambda d: d["draw"])))
    return found.select(
        *area, F.col("n_markets").cast("int").alias("n_markets"), "delta_mean",
        array_quantile(F.col("draws"), F.lit((1 - ci_level) / 2)).alias("delta_lower"),
        array_quantile(F.col("draws"), F.lit((1 + ci_level) / 2)).alias("delta_upper"),
        share_above(F.col("draws")).alias("prob_positive"),
    )


# Reference SQL (DuckDB, over the delivered tables as views) of both; the test suite compares the results with it.
UNIT_SLIPS_SQL = f"""
WITH clean AS ({CLEAN_MEMBER_LINES_SQL})
SELECT line_id, market_id, month, item_code, outlet_code, volume_hl, typical_hl, volume_hl / 100 AS corrected_hl
FROM clean JOIN (
    SELECT market_id, outlet_code, item_code, median(abs(volume_hl)) AS typical_hl FROM clean GROUP BY ALL
) USING (market_id, outlet_code, item_code)
WHERE typical_hl > 0 AND abs(volume_hl) / typical_hl > 10
"""

INCREMENTAL_SHARE_SQL = f"""
WITH clean AS ({CLEAN_MEMBER_LINES_SQL}), lift AS ({MARKET_LIFT_SQL}),
sold AS (
    SELECT c.market_id, sum(CAST(c.volume_hl AS DECIMAL(38, 12))) AS new_hl
    FROM clean c JOIN lift l USING (market_id, month)
    WHERE c.item_code IN (SELECT upper(trim(item_code)) FROM products WHERE is_innovation)
    GROUP BY c.market_id
),
gained AS (SELECT market_id, count(*) AS n_months, sum(delta_mean) AS lift_hl FROM lift GROUP BY market_id)
SELECT market_id, CAST(n_months AS INTEGER) AS n_months, CAST(new_hl AS DOUBLE) AS new_hl, lift_hl,
       CAST(new_hl AS DOUBLE) - lift_hl AS displaced_hl,
       CASE WHEN new_hl <> 0 THEN 100 * lift_hl / CAST(new_hl AS DOUBLE) END AS incremental_pct
FROM gained JOIN sold USING (market_id)
"""
