"""Column layouts shared by readers, writers and jobs."""

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# One polled price per ticker: the layout of the tick log and its CSV files.
TICK_COLUMNS = [
    "datetime", "open", "high", "low", "close", "volume", "ticker", "fetch_time", "market_status",
]
TICK_SCHEMA = StructType([
    StructField("datetime", TimestampType()),
    StructField("open", DoubleType()),
    StructField("high", DoubleType()),
    StructField("low", DoubleType()),
    StructField("close", DoubleType()),
    StructField("volume", DoubleType()),
    StructField("ticker", StringType()),
    StructField("fetch_time", TimestampType()),
    StructField("market_status", IntegerType()),
])

PRICE_FIELDS = ["open", "high", "low", "close", "volume"]

WINDOW_METRICS_SCHEMA = StructType([
    StructField("window_start", TimestampType()),
    StructField("window_end", TimestampType()),
    StructField("ticker", StringType()),
    StructField("avg_price", DoubleType()),
    StructField("volatility", DoubleType()),
    StructField("market_status", IntegerType()),
])
WINDOW_METRICS_COLUMNS = [f.name for f in WINDOW_METRICS_SCHEMA.fields]

# The metrics table the dashboard reads: window metrics plus percent change.
METRICS_SCHEMA = StructType([
    StructField("window_start", TimestampType()),
    StructField("ticker", StringType()),
    StructField("avg_price", DoubleType()),
    StructField("volatility", DoubleType()),
    StructField("pct_change", DoubleType()),
    StructField("market_status", IntegerType()),
])
METRICS_COLUMNS = [f.name for f in METRICS_SCHEMA.fields]

ALERT_SCHEMA = StructType([
    StructField("window_start", TimestampType()),
    StructField("ticker", StringType()),
    StructField("pct_change", DoubleType()),
    StructField("volatility", DoubleType()),
    StructField("price_alert", StringType()),
    StructField("volatility_alert", BooleanType()),
])

LINE_SCHEMA = StructType([
    StructField("batch_id", LongType()),
    StructField("received_at", TimestampType()),
    StructField("line", StringType()),
])
