"""Member panels: approximate medians stay within their rank bound of the exact ones."""

from __future__ import annotations

import datetime as dt

from launchlift import jobs
from launchlift.operators import members as MB
from launchlift.sources.tables import MARKETS_SCHEMA, MEMBER_SALES_SCHEMA, PORTFOLIO_TOTALS_SCHEMA, PRODUCTS_SCHEMA
from tests import oracle


def _member_values(root):
    """Every market, month and group's member volumes, missing products as 0 (DuckDB)."""
    cells = MB.MEMBER_PANEL_SQL.split("SELECT g.market_id, g.date, a.med")[0]
    sql = cells + "SELECT market_id, date, proxy_group, list(v) FROM cells GROUP BY ALL"
    return {(m, d, g): sorted(v) for m, d, g, v in oracle.connect(root).execute(sql).fetchall()}


def test_approximate_medians_within_rank_bound(spark, medium):
    values = _member_values(medium)
    approx = {(r["market_id"], r["date"]): r for r in jobs.approx_proxy_medians(spark, medium).collect()}
    exact = {(r["market_id"], r["date"]): r for r in jobs.build_member_panel(spark, medium).collect()}
    assert approx.keys() == exact.keys()
    checked = 0
    for key, row in approx.items():
        assert row["control_market"] == exact[key]["control_market"]
        for grp, col in (("A", "proxy_A"), ("B", "proxy_B")):
            vals = values.get((*key, grp))
            if vals is None:
                assert row[col] == exact[key][col]
                continue
            n = len(vals)
            ranks = [i for i, v in enumerate(vals) if v == row[col]]
            assert ranks, (key, grp)
            assert min(abs(i - (n - 1) / 2) for i in ranks) <= 0.01 * n + 1
            checked += 1
    assert checked > 0


def test_a_panel_reads_its_sales_lines_once(spark, capsys):
    month, loaded = dt.date(2024, 1, 1), dt.datetime(2024, 2, 1)
    sales = [(n, market, month, "a", "o", "c", 2.0 * n, loaded) for n, market in ((1, 1), (2, 1), (3, 2))]
    markets = [(1, "x", "DE", None, "exposed", 2, month), (2, "y", "DE", None, "control", None, month)]
    inputs = [
        MB.dedupe_member_sales(spark.createDataFrame(sales, MEMBER_SALES_SCHEMA)),
        spark.createDataFrame([("a", "a", "b", 500, "A", False, None)], PRODUCTS_SCHEMA),
        spark.createDataFrame(markets, MARKETS_SCHEMA),
        spark.createDataFrame([(1, month, 9.0, 1, loaded)], PORTFOLIO_TOTALS_SCHEMA),
    ]
    panel = MB.build_member_panel(*inputs)
    panel.explain()
    assert "line_id" not in capsys.readouterr().out
    assert [tuple(r) for r in panel.collect()] == [(1, month, 6.0, None, 6.0, 9.0)]
