"""Command-line interface with one subcommand per job. Paths may be on any file system that Spark can access."""

import argparse
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from tickertone.config import (
    MODEL_SCOPES,
    RESAMPLINGS,
    FeatureSettings,
    LabelRules,
    Period,
)
from tickertone.ml.neighbors import APPROXIMATE_PROBES, EXACT_PROBES
from tickertone.ml.scaling import model_tickers
from tickertone.ml.tuning import SEARCH_DRAWS, TUNED_MODELS
from tickertone.operators.features import with_indicator_columns
from tickertone.operators.ordering import first_rows
from tickertone.plans import (
    audit,
    baseline,
    collection,
    dashboard,
    features,
    forecasts,
    modelling,
    scoring,
    tone,
)
from tickertone.plans.publishing import publish
from tickertone.plans.studies import run_ablation, run_backtest, run_learning_curve
from tickertone.queries.catalog import all_queries
from tickertone.runtime import build_session
from tickertone.schemas import POST_ARCHIVE_SCHEMA, TABLE_SCHEMAS, TONE_WORDS_SCHEMA
from tickertone.sources.csv_files import export_csv
from tickertone.sources.legacy_csv import read_lines
from tickertone.sources.stored_table import StoredTable
from tickertone.sources.tables import read_input
from tickertone.streaming.hours import (
    maintain_history,
    maintain_labels,
    maintain_ticker_hours,
)
from tickertone.streaming.micro_batches import TriggerConfig
from tickertone.streaming.posts import ingest_posts, merge_streams, upsert_archive
from tickertone.streaming.scoring import score_signals
from tickertone.text.pretrained import load_pretrained_scorer
from tickertone.text.scoring import build_lexicon_scorer

_LOCATIONS = {
    "hits": "landed search hits",
    "bars": "delivered price bars",
    "archive": "the post archive",
    "seed": "an older archive file to start from; it may be missing",
    "csv": "older CSV copies of the archive",
    "features": "the labelled feature table",
    "results": "the result table of an experiment",
    "models": "the folder of saved models",
    "landing": "the folder where Parquet files land",
    "data": "a folder of Parquet tables",
    "table": "a stored table",
    "output": "where to write",
}

_SINGLE_SOURCE_STREAMS = {
    "posts": ingest_posts,
    "archive": upsert_archive,
    "ticker_hours": maintain_ticker_hours,
    "history": maintain_history,
    "labels": maintain_labels,
}

_NEIGHBOR_SEARCHES = {"exact": EXACT_PROBES, "approximate": APPROXIMATE_PROBES}
_STUDIES = {
    "ablation": run_ablation,
    "backtest": run_backtest,
    "learning-curve": run_learning_curve,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tickertone").setLevel(logging.INFO)
    options.run(spark or build_session(f"tickertone {options.command}"), options)


def _score_posts(spark: SparkSession, options: Namespace) -> None:
    """Score the sentiment of search hits with a pretrained model or a lexicon."""
    if options.model:
        scorer = load_pretrained_scorer(spark, options.model)
    else:
        scorer = build_lexicon_scorer(
            read_input(spark, options.tone_words, TONE_WORDS_SCHEMA)
        )
    tone.score_landed_hits(spark, options.hits, options.output, scorer)


def _collect_posts(spark: SparkSession, options: Namespace) -> None:
    """Join incoming posts with price bars and upsert them into the archive."""
    if not options.runs:
        collection.collect(
            spark, options.hits, options.bars, options.archive, options.seed
        )
        return
    if options.seed:
        collection.seed_archive(spark, options.seed, options.archive)
    collection.collect_runs(
        spark, options.runs, options.hits, options.bars, options.archive
    )


def _merge_legacy(spark: SparkSession, options: Namespace) -> None:
    """Merge legacy CSV exports with the current archive, if it exists. Archive rows take precedence."""
    archive = read_input(spark, options.archive, POST_ARCHIVE_SCHEMA, missing_ok=True)
    collection.merge_legacy(read_lines(spark, options.csv), archive, options.output)


def _features(spark: SparkSession, options: Namespace) -> None:
    """Build the labelled feature table from the archive."""
    job = features.refresh_features if options.refresh else features.build_features
    job(spark, options.archive, options.output, _build_feature_settings(options))


def _run_audit(spark: SparkSession, options: Namespace) -> None:
    """Report data quality and write the datasets for the exploratory charts."""
    audit.run_audit(
        spark, options.archive, options.features, options.output, options.ticker
    ).show(truncate=False)


def _run_baseline(spark: SparkSession, options: Namespace) -> None:
    """Fit and evaluate the post-level baseline model."""
    baseline.run_baseline(spark, options.archive, options.output)


def _train(spark: SparkSession, options: Namespace) -> None:
    """Compare, tune, select and save models."""
    experiment = modelling.Experiment(
        experiment_id=options.experiment_id,
        scopes=options.scopes,
        resamplings=options.resamplings,
        tuned_models=TUNED_MODELS if options.tuning else {},
        search_draws=options.draws,
        neighbor_probes=_NEIGHBOR_SEARCHES[options.neighbors],
    )
    results = modelling.train_and_select(
        spark, options.features, options.output, experiment
    )
    results.filter("selected").show(truncate=False)


def _rescore(spark: SparkSession, options: Namespace) -> None:
    """Score the test set with the saved models."""
    scoring.rescore(
        spark, options.features, options.models, options.output, options.scopes
    )


def _publish_dashboard(spark: SparkSession, options: Namespace) -> None:
    """Publish the dashboard's menus and views."""
    dashboard.refresh_dashboard(
        spark, options.features, options.results, options.output
    )


def _run_forecast_pipeline(spark: SparkSession, options: Namespace) -> None:
    """Run ingestion, feature engineering and training in order."""
    settings = _build_feature_settings(options)
    forecasts.run_forecasts(
        spark, options.hits, options.bars, options.seed, options.output, settings
    )


def _run_hourly_forecasts(spark: SparkSession, options: Namespace) -> None:
    """Forecast every out-of-sample ticker-hour with the saved combined model."""
    forecasts.issue_hourly_forecasts(
        spark,
        options.archive,
        options.models,
        options.output,
        _build_feature_settings(options),
    )


def _run_study(spark: SparkSession, options: Namespace) -> None:
    """Run a social feature ablation, a monthly walk-forward backtest or a boosting learning curve study."""
    _STUDIES[options.kind](spark, options.features, options.output)


def _publish(spark: SparkSession, options: Namespace) -> None:
    """Publish the archive, the labelled dataset and the result tables as sorted CSV."""
    publish(spark, options.archive, options.features, options.results, options.output)


def _run_stream(spark: SparkSession, options: Namespace) -> None:
    """Update a table from a file stream. The posts table reads search hits; the others read archive rows."""
    _SINGLE_SOURCE_STREAMS[options.keep](
        spark, options.landing, options.output, _build_trigger_settings(options)
    ).awaitTermination()


def _stream_merge(spark: SparkSession, options: Namespace) -> None:
    """Incrementally join the post stream with the price bar stream."""
    merge_streams(
        spark,
        options.hits,
        options.bars,
        options.output,
        _build_trigger_settings(options),
    ).awaitTermination()


def _stream_scores(spark: SparkSession, options: Namespace) -> None:
    """Score a stream of signals with a saved model."""
    query = score_signals(
        spark,
        options.landing,
        options.models,
        options.output,
        _build_trigger_settings(options),
        options.scope,
    )
    query.awaitTermination()


def _export(spark: SparkSession, options: Namespace) -> None:
    """Export a table as CSV."""
    df = read_input(spark, options.table, TABLE_SCHEMAS[options.schema])
    if options.indicator_columns:
        df = with_indicator_columns(df, model_tickers(df))
    export_csv(df, options.output, options.order)


def _run_query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query on a data directory and save the result or print its first rows."""
    result = all_queries()[options.name](spark, options.data)
    if options.output:
        StoredTable(spark, options.output).replace(result)
    else:
        result.show(truncate=False)


def _show(spark: SparkSession, options: Namespace) -> None:
    """Print the first rows of a stored table."""
    df = StoredTable(spark, options.table).read()
    first_rows(df, options.order or df.columns, options.rows).show(
        options.rows, truncate=False
    )


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Compact a stored table's upserts into a single directory."""
    StoredTable(spark, options.table).compact()


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tickertone", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[SparkSession, Namespace], None], *path_args: str
    ) -> ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.set_defaults(run=handler)
        for path_arg in path_args:
            command_parser.add_argument(
                f"--{path_arg}",
                required=True,
                metavar="PATH",
                help=_LOCATIONS[path_arg],
            )
        return command_parser

    scorers = add_command(
        "score-posts", _score_posts, "hits", "output"
    ).add_mutually_exclusive_group(required=True)
    scorers.add_argument(
        "--model", metavar="PATH", help="the folder of a classifier exported to ONNX"
    )
    scorers.add_argument(
        "--tone-words", metavar="PATH", help="a table of words and their tones"
    )

    collect = add_command("collect", _collect_posts, "hits", "bars", "archive")
    collect.add_argument("--seed", metavar="PATH", help=_LOCATIONS["seed"])
    collect.add_argument(
        "--runs",
        metavar="PATH",
        help="the schedule; apply its unfinished runs one by one",
    )
    add_command("merge-legacy", _merge_legacy, "csv", "archive", "output")

    build = add_command("features", _features, "archive", "output")
    build.add_argument(
        "--refresh",
        action="store_true",
        help="redo only what the latest collections changed",
    )
    _add_feature_options(build)
    add_command("audit", _run_audit, "archive", "features", "output").add_argument(
        "--ticker", help="the example ticker"
    )
    add_command("baseline", _run_baseline, "archive", "output")

    train = add_command("train", _train, "features", "output")
    train.add_argument("--tuning", action=argparse.BooleanOptionalAction, default=True)
    train.add_argument(
        "--draws", type=int, default=SEARCH_DRAWS, help="settings to try per search"
    )
    train.add_argument(
        "--resamplings", nargs="+", choices=RESAMPLINGS, default=RESAMPLINGS
    )
    train.add_argument(
        "--neighbors",
        choices=_NEIGHBOR_SEARCHES,
        default="exact",
        help="the search behind smote",
    )
    train.add_argument("--experiment-id", type=int, default=1)
    for subparser in (
        train,
        add_command("rescore", _rescore, "features", "models", "output"),
    ):
        subparser.add_argument(
            "--scopes", nargs="+", choices=MODEL_SCOPES, default=MODEL_SCOPES
        )

    add_command("dashboard", _publish_dashboard, "features", "results", "output")
    _add_feature_options(
        add_command(
            "forecasts", _run_forecast_pipeline, "hits", "bars", "seed", "output"
        )
    )

    _add_feature_options(
        add_command(
            "hourly-forecasts", _run_hourly_forecasts, "archive", "models", "output"
        )
    )
    add_command("study", _run_study, "features", "output").add_argument(
        "kind", choices=_STUDIES
    )
    add_command("publish", _publish, "archive", "features", "results", "output")

    stream = add_command("stream", _run_stream, "landing", "output")
    stream.add_argument("keep", choices=_SINGLE_SOURCE_STREAMS)
    stream_scores = add_command(
        "stream-scores", _stream_scores, "landing", "models", "output"
    )
    stream_scores.add_argument("--scope", choices=MODEL_SCOPES, default="combined")
    for subparser in (
        stream,
        stream_scores,
        add_command("stream-merge", _stream_merge, "hits", "bars", "output"),
    ):
        subparser.add_argument(
            "--files-per-batch", type=int, default=TriggerConfig.files_per_batch
        )
        subparser.add_argument(
            "--interval",
            help='such as "5 minutes"; without it the stream stops when caught up',
        )

    query = add_command("query", _run_query, "data")
    query.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query.add_argument("--output", metavar="PATH", help=_LOCATIONS["output"])
    export = add_command("export", _export, "table", "output")
    export.add_argument("--schema", choices=TABLE_SCHEMAS, required=True)
    export.add_argument(
        "--indicator-columns", action="store_true", help="add a 0/1 column per ticker"
    )
    show = add_command("show", _show, "table")
    show.add_argument("--rows", type=int, default=5)
    for subparser in (export, show):
        subparser.add_argument(
            "--order",
            nargs="+",
            default=(),
            metavar="COLUMN",
            help="the columns to sort by",
        )
    add_command("compact", _compact, "table")
    return parser


def _add_feature_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--start",
        type=datetime.fromisoformat,
        default=Period.start,
        help="first UTC hour to use",
    )
    parser.add_argument(
        "--end", type=datetime.fromisoformat, help="last UTC hour to use"
    )
    parser.add_argument(
        "--threshold",
        type=float,
        default=LabelRules.threshold,
        help="smaller moves get no label",
    )
    parser.add_argument(
        "--max-intraday-hours", type=float, default=LabelRules.max_intraday_hours
    )
    parser.add_argument(
        "--max-overnight-hours", type=float, default=LabelRules.max_overnight_hours
    )
    parser.add_argument(
        "--rolling-rows",
        type=int,
        default=FeatureSettings.rolling_rows,
        help="history of z-scores",
    )


def _build_feature_settings(options: Namespace) -> FeatureSettings:
    rules = LabelRules(
        options.threshold, options.max_intraday_hours, options.max_overnight_hours
    )
    return FeatureSettings(
        Period(options.start, options.end), rules, options.rolling_rows
    )


def _build_trigger_settings(options: Namespace) -> TriggerConfig:
    return TriggerConfig(options.files_per_batch, options.interval)
