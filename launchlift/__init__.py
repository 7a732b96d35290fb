"""Launch-lift analytics on Spark.

Estimates how much extra monthly sales volume a product launch brought, for many
series at once: validates delivered monthly panels, builds walk-forward and rolling
training windows, fits forecasters per window in parallel, and turns predictive draws
into monthly lift, product attribution, backtest accuracy and report tables.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
