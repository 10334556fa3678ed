import pandas as pd

from tests.builders import write_parquet_files, sample
from tests.compare import assert_same_rows
from tickertone.plans.audit import run_audit
from tickertone.plans.dashboard import read_view, refresh_dashboard
from tickertone.reports import posts, quality
from tickertone.reports.tallies import hour_tallies, compute_post_counters
from tickertone.sources.tables import table_path


def test_audit_writes_data_for_every_chart(spark, data_dir, tmp_path):
    run_audit(
        spark,
        table_path(data_dir, "post_archive"),
        table_path(data_dir, "feature_rows"),
        str(tmp_path),
    )
    reports = {
        report_dir.name: pd.concat(
            pd.read_csv(part_file, dtype=str) for part_file in report_dir.rglob("*.csv")
        )
        for report_dir in tmp_path.iterdir()
    }
    assert len(reports) == 11 and not any(report.empty for report in reports.values())
    top_tickers = reports["ticker_coverage"].query("coverage_rank == '1'")["ticker"]
    assert set(reports["example_timeline"]["ticker"]) == set(top_tickers)


def test_reports_from_hourly_aggregates_match_post_level_reports(spark, data_dir):
    archive_df = spark.read.parquet(table_path(data_dir, "post_archive"))
    hourly_df = hour_tallies(archive_df)
    for build_report in (
        posts.ticker_coverage,
        posts.monthly_activity,
        posts.sentiment_buckets,
    ):
        assert_same_rows(
            build_report(hourly_df),
            build_report(compute_post_counters(archive_df)).toArrow(),
        )
    assert_same_rows(
        quality.null_counts_from_aggregates(hourly_df),
        quality.null_counts(archive_df.drop("row_id")).toArrow(),
    )


def test_report_on_post_counters_prunes_unused_columns(spark, data_dir, capsys):
    posts.sentiment_buckets(
        compute_post_counters(spark.read.parquet(table_path(data_dir, "post_archive")))
    ).explain("formatted")
    assert "ReadSchema: struct<sentiment:double>" in capsys.readouterr().out


def test_dashboard_is_empty_when_signals_and_split_column_are_missing(
    spark, data_dir, tmp_path
):
    results_path = write_parquet_files(
        tmp_path / "results",
        sample(data_dir, "experiment_results").drop_columns("split_name"),
    )
    output_dir = str(tmp_path / "dashboard")
    assert (
        refresh_dashboard(
            spark, str(tmp_path / "absent"), results_path, output_dir
        ).count()
        == 0
    )
    for view in ("samples", "histograms", "timelines", "metrics", "metric_bars"):
        assert read_view(spark, output_dir, view).count() == 0
