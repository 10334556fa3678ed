"""Export the archive, the labelled dataset and the result tables as sorted CSV for downstream tools."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.ml.selection import TUNED_SUFFIX, reported_test_rows
from tickertone.operators.joins import stack
from tickertone.runtime import map_concurrently
from tickertone.schemas import (
    EXPERIMENT_RESULTS_SCHEMA,
    FEATURE_ROWS_SCHEMA,
    LONG,
    POST_ARCHIVE_SCHEMA,
    struct,
)
from tickertone.sources.csv_files import (
    export_csv,
    load_csv,
    assign_row_ids_in_file_order,
)
from tickertone.sources.tables import read_input

log = logging.getLogger(__name__)

ARCHIVE_ORDER = ("ticker", "ts", "row_id")
FEATURE_ORDER = ("ticker", "ts", "target_type", "sample_id")


def publish(
    spark: SparkSession,
    archive_path: str,
    features_path: str,
    results_path: str,
    output_dir: str,
) -> DataFrame:
    """Write six CSV exports, read them back and return each record's export name, position and source id."""
    results_df = read_input(spark, results_path, EXPERIMENT_RESULTS_SCHEMA)
    results_order = [
        "experiment_id",
        "model_scope",
        "split_name",
        F.desc("f1"),
        "result_id",
    ]
    is_tuned = F.col("model_name").endswith(TUNED_SUFFIX)
    exports = {
        "archive": (
            read_input(spark, archive_path, POST_ARCHIVE_SCHEMA),
            ARCHIVE_ORDER,
        ),
        "features": (
            read_input(spark, features_path, FEATURE_ROWS_SCHEMA),
            FEATURE_ORDER,
        ),
        "final_results": (results_df, results_order),
        "tuned_comparison": (results_df.filter(is_tuned), results_order),
        "base_comparison": (results_df.filter(~is_tuned), results_order),
        "final_summary": (reported_test_rows(results_df), results_order),
    }

    def export_dataset(name: str) -> DataFrame:
        (df, sort_cols), path = exports[name], f"{output_dir}/{name}"
        export_csv(df, path, sort_cols)
        id_col = df.columns[0]
        records_df, record_count = assign_row_ids_in_file_order(
            load_csv(spark, path, struct(**{id_col: LONG})), "record_no"
        )
        log.info("Published %d records to %s", record_count, path)
        return records_df.select(
            F.lit(name).alias("export_name"),
            "record_no",
            F.col(id_col).alias("source_id"),
        )

    return stack(map_concurrently(spark, export_dataset, exports))
