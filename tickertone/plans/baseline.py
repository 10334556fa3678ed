"""Post-level baseline: a single logistic regression on raw archive columns.

It treats every post as a sample and mostly learns that the next row has the same price. It is kept as
the benchmark for the ticker-hour models.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.ml.forecasters import score_if_fitted
from tickertone.ml.metrics import (
    classification_report,
    classifier_metrics,
    confusion_matrix,
)
from tickertone.ml.models import Logistic
from tickertone.ml.split import split_in_order
from tickertone.ml.study import Study
from tickertone.operators.labels import label_posts_by_next_close
from tickertone.plans.reporting import write_reports
from tickertone.runtime import materialize
from tickertone.schemas import BASELINE_FEATURES, LABEL, POST_ARCHIVE_SCHEMA
from tickertone.sources.tables import read_input

log = logging.getLogger(__name__)


def run_baseline(spark: SparkSession, archive_path: str, output_dir: str) -> DataFrame:
    """Train on the first 80% of rows by ticker and time, evaluate on the last 20% and return the test scores."""
    labelled_df = label_posts_by_next_close(
        read_input(spark, archive_path, POST_ARCHIVE_SCHEMA)
    )
    complete_df = labelled_df.dropna(subset=list(BASELINE_FEATURES)).withColumnRenamed(
        "row_id", "sample_id"
    )
    split = split_in_order(
        materialize(complete_df), ["ticker", "ts", "sample_id"], validation_share=0
    )
    log.info(
        "The baseline has %d train and %d test rows", split.train_size, split.test_size
    )

    forecaster = Study(split, BASELINE_FEATURES).fit(Logistic())
    scored_test_df = score_if_fitted(forecaster, split.test).withColumnRenamed(
        "sample_id", "row_id"
    )
    scores_df = materialize(
        scored_test_df.select(
            "row_id", "ticker", "split_name", LABEL, "probability", "prediction"
        )
    )
    group_keys = ["split_name"]
    reports = {
        "label_balance": lambda: split.rows.groupBy("split_name", LABEL).agg(
            F.count("*").alias("row_count")
        ),
        "classification_report": lambda: classification_report(scores_df, group_keys),
        "metrics": lambda: classifier_metrics(scores_df, group_keys),
        "confusion_matrix": lambda: confusion_matrix(scores_df, group_keys),
    }
    write_reports(spark, output_dir, reports)
    return scores_df.drop("split_name")
