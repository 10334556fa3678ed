"""Table schemas and column groups. Timestamps are ``timestamp_ntz`` in UTC unless noted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIME = TimestampNTZType()


def struct(**fields: DataType) -> StructType:
    """Build a schema of nullable columns in keyword argument order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match ``schema`` exactly, filling missing columns with null."""
    existing_cols = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in existing_cols else F.lit(None))
            .cast(f.dataType)
            .alias(f.name)
            for f in schema
        ]
    )


HOUR_KEY = ("ticker", "ts")
POST_KEY = ("ticker", "ts", "text")
SIGNAL_KEY = ("ticker", "ts", "target_type", "target_ts")
CANDIDATE_KEY = ("model_scope", "model_name", "resampling")
RESULT_KEY = (*CANDIDATE_KEY, "split_name")

PRICES = ("open_price", "high_price", "low_price", "close_price")
MARKET_VALUES = (*PRICES, "volume")
POST_COLUMNS = (*POST_KEY, "sentiment", "post_count", *MARKET_VALUES)
SENTIMENT_STATS = (
    "sentiment_mean",
    "sentiment_median",
    "sentiment_std",
    "sentiment_min",
    "sentiment_max",
)
POST_COUNTS = (
    "positive_post_count",
    "negative_post_count",
    "neutral_post_count",
    "post_count",
)
HOUR_VALUES = (*MARKET_VALUES, *SENTIMENT_STATS, *POST_COUNTS, "bullishness_index")
METRICS = ("precision_up", "recall_up", "f1", "roc_auc", "pr_auc")

LABEL = "target_direction"
# Outcomes observed after a signal. These columns are kept for audits and never used as model features.
OUTCOMES = ("reference_price", "target_price", "target_return", LABEL)

_MARKET_FIELDS = {**dict.fromkeys(PRICES, DOUBLE), "volume": LONG}

CLASS_SCORES_TYPE = ArrayType(struct(label=STRING, score=DOUBLE))

SEARCH_HITS_SCHEMA = struct(
    hit_id=LONG,
    run_id=LONG,
    ticker=STRING,
    page_no=INT,
    post_id=LONG,
    text=STRING,
    created_at=STRING,
    scores=CLASS_SCORES_TYPE,
)

# ``local_start`` is the exchange's local time; subtract the offset to get UTC.
PRICE_BARS_SCHEMA = struct(
    bar_id=LONG,
    symbol=STRING,
    local_start=TIME,
    utc_offset_minutes=INT,
    **_MARKET_FIELDS,
)

POST_ARCHIVE_SCHEMA = struct(
    row_id=LONG,
    ticker=STRING,
    ts=TIME,
    text=STRING,
    sentiment=DOUBLE,
    post_count=LONG,
    **_MARKET_FIELDS,
)

LEGACY_LINES_SCHEMA = struct(line_id=LONG, file_name=STRING, raw_line=STRING)

_BASE_FEATURE_FIELDS = {
    "target_horizon_hours": DOUBLE,
    **_MARKET_FIELDS,
    **dict.fromkeys(("log_volume", "hourly_return", "high_low_range"), DOUBLE),
    **dict.fromkeys(
        ("close_return_1", "close_return_6", "close_return_24", "volume_z_24"), DOUBLE
    ),
    **dict.fromkeys(SENTIMENT_STATS, DOUBLE),
    **dict.fromkeys(("sentiment_ema_4", "sentiment_ema_24", "sentiment_z_24"), DOUBLE),
    **dict.fromkeys(POST_COUNTS, LONG),
    **dict.fromkeys(("post_count_z_24", "bullishness_index"), DOUBLE),
    **dict.fromkeys(
        (
            "signal_hour_sin",
            "signal_hour_cos",
            "signal_weekday_sin",
            "signal_weekday_cos",
        ),
        DOUBLE,
    ),
    "is_overnight": INT,
}

# The numeric model inputs, in order. One indicator per ticker follows them.
BASE_FEATURES = tuple(_BASE_FEATURE_FIELDS)
# The raw inputs of the post-level baseline model.
BASELINE_FEATURES = (*MARKET_VALUES, "sentiment", "post_count")

SIGNAL_TIMES = ("ts", "signal_start", "signal_end", "target_ts", "reference_ts")

FEATURE_ROWS_SCHEMA = struct(
    sample_id=LONG,
    target_type=STRING,
    ticker=STRING,
    **dict.fromkeys(SIGNAL_TIMES, TIME),
    **_BASE_FEATURE_FIELDS,
    reference_price=DOUBLE,
    target_price=DOUBLE,
    target_return=DOUBLE,
    target_direction=INT,
)

HOLDOUT_SCORES_SCHEMA = struct(
    score_id=LONG,
    **dict.fromkeys(RESULT_KEY, STRING),
    target_direction=INT,
    probability=DOUBLE,
)

EXPERIMENT_RESULTS_SCHEMA = struct(
    result_id=LONG,
    experiment_id=LONG,
    **dict.fromkeys(RESULT_KEY, STRING),
    **dict.fromkeys(METRICS, DOUBLE),
)

COLLECTION_RUNS_SCHEMA = struct(run_id=LONG, started_at=TIME)
WATCHLIST_SCHEMA = struct(ticker=STRING)
TONE_WORDS_SCHEMA = struct(word=STRING, tone=STRING)
TEXT_MODEL_SCHEMA = struct(file_name=STRING, content=BinaryType())

TABLE_SCHEMAS = {
    "search_hits": SEARCH_HITS_SCHEMA,
    "price_bars": PRICE_BARS_SCHEMA,
    "post_archive": POST_ARCHIVE_SCHEMA,
    "legacy_lines": LEGACY_LINES_SCHEMA,
    "feature_rows": FEATURE_ROWS_SCHEMA,
    "holdout_scores": HOLDOUT_SCORES_SCHEMA,
    "experiment_results": EXPERIMENT_RESULTS_SCHEMA,
    "collection_runs": COLLECTION_RUNS_SCHEMA,
    "watchlist": WATCHLIST_SCHEMA,
    "tone_words": TONE_WORDS_SCHEMA,
    "text_model": TEXT_MODEL_SCHEMA,
}
