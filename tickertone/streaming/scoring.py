"""Streaming inference on incoming signals."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickertone.ml.saved_models import load_model
from tickertone.ml.split import filter_by_scope
from tickertone.schemas import (
    DOUBLE,
    FEATURE_ROWS_SCHEMA,
    INT,
    LONG,
    OUTCOMES,
    STRING,
    TIME,
    struct,
)
from tickertone.streaming.micro_batches import (
    TriggerConfig,
    read_landing_stream,
    build_checkpointed_writer,
)

SCORED_SIGNALS_SCHEMA = struct(
    sample_id=LONG,
    ticker=STRING,
    ts=TIME,
    target_type=STRING,
    probability=DOUBLE,
    prediction=INT,
)


def score_signals(
    spark: SparkSession,
    signals_dir: str,
    models_dir: str,
    output_dir: str,
    trigger_config: TriggerConfig = TriggerConfig(),
    scope: str = "combined",
) -> StreamingQuery:
    """Score the scope's signals with its saved model, scaler and ticker list, and write to ``output_dir/scores``.

    Scoring is stateless, so Spark's Parquet sink is enough to guarantee exactly-once output.
    """
    saved_model = load_model(spark, models_dir, scope)
    if saved_model is None:
        raise FileNotFoundError(f"{models_dir} has no model for the {scope} scope")
    signals = filter_by_scope(
        read_landing_stream(spark, signals_dir, FEATURE_ROWS_SCHEMA, trigger_config),
        scope,
    ).drop(*OUTCOMES)
    scores = saved_model.forecaster.score(signals).select(*SCORED_SIGNALS_SCHEMA.names)
    return (
        build_checkpointed_writer(scores, output_dir, trigger_config)
        .format("parquet")
        .start(f"{output_dir}/scores")
    )
