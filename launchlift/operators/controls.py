"""Which control market moved most like an exposed one before the launch.

Markets are compared by the ranks of their monthly volumes. Exposed and control markets are dealt into
blocks, and every two blocks meet in a group of their own, so no task holds all of either.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchlift.operators.members import exact_sum, normalise_code
from launchlift.session import ship_package

MONTHS = 36
BLOCK_MARKETS = 4096


def volumes_before(clean: DataFrame, products: DataFrame, launch: dt.date) -> DataFrame:
    """``market_id, volumes``: existing products' volume in each of the 36 months before ``launch``.

    Markets that lack one of these months are left out.
    """
    old = products.where(~F.col("is_innovation")).select(normalise_code(F.col("item_code")).alias("item_code")).distinct()
    first = F.add_months(F.lit(launch), -MONTHS)
    inside = clean.where((F.col("month") >= first) & (F.col("month") < F.lit(launch))).join(old, "item_code", "left_semi")
    months = inside.groupBy("market_id", "month").agg(exact_sum(F.col("volume_hl")).alias("volume"))
    series = months.groupBy("market_id").agg(F.array_sort(F.collect_list(F.struct("month", "volume"))).alias("months"))
    return series.where(F.size("months") == MONTHS).select("market_id", F.col("months.volume").alias("volumes"))


def centred_ranks(volumes: pd.Series) -> np.ndarray:
    """Twice the rank of each month less its mean, a whole number; equal volumes share their mean rank."""
    ranks = pd.DataFrame(volumes.to_list()).rank(axis=1).to_numpy()
    return (2 * ranks).astype(np.int64) - (ranks.shape[1] + 1)


def rank_correlation(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Correlation of every row of ``a`` with every row of ``b`` to 6 decimals; NaN where one doesn't vary."""
    with np.errstate(invalid="ignore", divide="ignore"):
        return np.round((a @ b.T) / np.sqrt(np.outer((a * a).sum(axis=1), (b * b).sum(axis=1))), 6)


def compare_block(exposed: pd.DataFrame, controls: pd.DataFrame) -> pd.DataFrame:
    """For each exposed market of a block its best control of another, and how many beat the present one."""
    columns = ["market_id", "control_id", "r", "r_assigned", "n_better"]
    if exposed.empty or controls.empty:
        return pd.DataFrame({c: pd.Series(dtype=float) for c in columns})
    controls = controls.sort_values("market_id")
    own = centred_ranks(exposed["volumes"])
    r = rank_correlation(own, centred_ranks(controls["volumes"]))
    known = exposed["assigned"].notna().to_numpy()
    assigned = np.full(len(own), np.nan)
    for i in np.flatnonzero(known):
        assigned[i] = rank_correlation(own[i : i + 1], centred_ranks(exposed["assigned"].iloc[i : i + 1]))[0, 0]
    best = np.where(np.isnan(r), -np.inf, r).argmax(axis=1)
    found = r[np.arange(len(r)), best]
    return pd.DataFrame({
        "market_id": exposed["market_id"].to_numpy(),
        "control_id": pd.Series(controls["market_id"].to_numpy()[best]).where(~np.isnan(found)).astype("Int64"),
        "r": found, "r_assigned": assigned, "n_better": (r > assigned[:, None]).sum(axis=1),
    })


def match_controls(volumes: DataFrame, markets: DataFrame) -> DataFrame:
    """``market_id, best_control_id, r_best, r_assigned, n_better`` of every exposed market with volumes.

    ``best_control_id`` is the control with the highest rank correlation, the smaller id among equals.
    ``n_better`` counts the controls that follow the market more closely than its present one; it and
    ``r_assigned`` are null if that can't be compared.
    """
    ship_package(volumes.sparkSession)
    placed = volumes.join(markets.select("market_id", "kind", "control_market_id"), "market_id")
    present = volumes.select(F.col("market_id").alias("control_market_id"), F.col("volumes").alias("assigned"))
    exposed = placed.where("kind = 'exposed'").join(present, "control_market_id", "left").select("market_id", "volumes", "assigned")
    controls = placed.where("kind = 'control'").select(F.col("market_id").alias("market_id"), F.col("volumes").alias("volumes"))
    blocks = {k: max(1, math.ceil(n / BLOCK_MARKETS)) for k, n in placed.groupBy("kind").count().collect()}
    deal = lambda kind: F.pmod(F.xxhash64("market_id"), F.lit(blocks.get(kind, 1))).cast("int")
    every = lambda kind: F.explode(F.sequence(F.lit(0), F.lit(blocks.get(kind, 1) - 1)))
    left = exposed.withColumn("e", deal("exposed")).withColumn("c", every("control"))
    right = controls.withColumn("c", deal("control")).withColumn("e", every("exposed"))
    schema = "market_id long, control_id long, r double, r_assigned double, n_better long"
    parts = left.groupBy("e", "c").cogroup(right.groupBy("e", "c")).applyInPandas(compare_block, schema)
    parts = parts.withColumns({c: F.when(~F.isnan(c), F.col(c)) for c in ("r", "r_assigned")})
    best = F.max(F.when(F.col("r").isNotNull(), F.struct("r", (-F.col("control_id")).alias("id"))))
    found = parts.groupBy("market_id").agg(best.alias("best"), F.max("r_assigned").alias("r_assigned"), F.sum("n_better").alias("n_better"))
    return exposed.select("market_id").join(found, "market_id", "left").select(
        "market_id", (-F.col("best.id")).alias("best_control_id"), F.col("best.r").alias("r_best"), "r_assigned",
        F.when(F.col("r_assigned").isNotNull(), F.col("n_better")).cast("int").alias("n_better"),
    )
