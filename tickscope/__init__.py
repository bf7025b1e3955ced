"""tickscope: market-tick analytics on Spark.

Turns polled price ticks into sliding-window metrics (average price, sample
volatility, market status, percent change) and derives the views a market
dashboard needs: snapshots, movers, alerts, series, extracts and exports.
Batch jobs and Structured Streaming jobs share the same column expressions.
"""

__version__ = "0.1.0"

from tickscope.operators.metrics import metrics_table, tumbling_metrics, window_metrics, with_pct_change
from tickscope.operators.views import latest_snapshot, top_gainers, top_losers

__all__ = [
    "window_metrics", "with_pct_change", "metrics_table", "tumbling_metrics",
    
    "latest_snapshot", "top_gainers", "top_losers",
]
