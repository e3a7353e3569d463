"""Fixed schemas of the tables the loader reads and writes."""

from pyspark.sql import types as T

# The history (target) table: nine columns in this order. Only pk may be NULL.
HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("week_from", T.StringType(), False),
        T.StructField("open", T.DoubleType(), False),
        T.StructField("high", T.StringType(), False),
        T.StructField("low", T.StringType(), False),
        T.StructField("close", T.DoubleType(), False),
        T.StructField("volume", T.StringType(), False),
        T.StructField("symbol", T.StringType(), False),
        T.StructField("avg", T.DoubleType(), False),
        T.StructField("pk", T.StringType(), True),
    ]
)
HISTORY_COLUMNS = [f.name for f in HISTORY_SCHEMA.fields]

# Text columns of the history that carry the 256-character limit.
HISTORY_TEXT_LIMIT = 256

# Bars as landed by each run, all values still text.
LANDING_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("week_from", T.StringType()),
        T.StructField("open", T.StringType()),
        T.StructField("high", T.StringType()),
        T.StructField("low", T.StringType()),
        T.StructField("close", T.StringType()),
        T.StructField("volume", T.StringType()),
    ]
)
LANDING_COLUMNS = [f.name for f in LANDING_SCHEMA.fields]
BAR_VALUE_COLUMNS = ["open", "high", "low", "close", "volume"]

# Raw responses of the price service, one row per request.
PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("series", T.StringType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

# Stage: one run's raw bars plus midpoint and key.
STAGE_SCHEMA = T.StructType(
    [
        T.StructField("week_from", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("open", T.StringType()),
        T.StructField("high", T.StringType()),
        T.StructField("low", T.StringType()),
        T.StructField("close", T.StringType()),
        T.StructField("volume", T.StringType()),
        T.StructField("avg", T.DecimalType(18, 4)),
        T.StructField("pk", T.StringType()),
    ]
)
STAGE_COLUMNS = [f.name for f in STAGE_SCHEMA.fields]

# Field names of one series entry in a response body, and the bare bar
# column each one becomes.
FIELD_NAMES = {
    "1. open": "open",
    "2. high": "high",
    "3. low": "low",
    "4. close": "close",
    "5. volume": "volume",
}

# Body member that holds the series, by requested series.
MONTHLY_MEMBER = "Monthly Time Series"
WEEKLY_MEMBER = "Weekly Time Series"
