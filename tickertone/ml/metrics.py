"""Classification metrics for any number of candidate models at once.

Functions take scored rows, with ``target_direction`` and ``probability`` columns, and the grouping ``keys``
that identify each candidate. Rows with a null probability are ignored. Scores are pre-aggregated before the
shuffle, and curves are accumulated over range partitions, so no single task has to hold all of a candidate's rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertone.functions.numeric import divide_or_zero
from tickertone.operators import sketches
from tickertone.operators.columns import record
from tickertone.operators.ordering import running_totals
from tickertone.schemas import LABEL

DECISION_THRESHOLD = 0.5
CLASSES = (0, 1)

# An approximate curve uses this many evenly spaced quantiles per class. Including the sketch's own error,
# each rate is within 0.001 and the AUC within 0.002 of the exact value.
_CURVE_QUANTILES = 1000


def predicted_class() -> Column:
    """Return 1 where ``probability`` exceeds the decision threshold, else 0."""
    return (F.col("probability") > DECISION_THRESHOLD).cast("int")


def confusion_matrix(scores_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return four rows per candidate, counting each combination of actual and predicted class."""
    cells = [
        record(
            {
                LABEL: actual,
                "prediction": predicted,
                "row_count": _confusion_column(actual, predicted),
            }
        )
        for actual in CLASSES
        for predicted in CLASSES
    ]
    return _confusion_counts(scores_df, keys).select(*keys, F.inline(F.array(*cells)))


def compute_f1(scores_df: DataFrame) -> float:
    """Return the F1 score of class 1 over all scored rows, or 0 if it is undefined."""
    return _confusion_counts(scores_df, []).select(_class_metrics(1)["f1"]).first()[0]


def classification_report(scores_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return precision, recall, F1 and support per observed class, plus accuracy and macro and weighted averages."""
    metrics = {label: _class_metrics(label) for label in CLASSES}
    support = {
        label: _confusion_column(label, 0) + _confusion_column(label, 1)
        for label in CLASSES
    }
    is_present = {
        label: support[label] + _confusion_column(1 - label, label) > 0
        for label in CLASSES
    }
    total_support = support[0] + support[1]

    def build_row(name: str, values: dict[str, Column], row_count: Column) -> Column:
        return record({"report_row": name, **values, "support": row_count})

    def average_metrics(weights: dict[int, Column]) -> dict[str, Column]:
        total = weights[0] + weights[1]
        return {
            m: (metrics[0][m] * weights[0] + metrics[1][m] * weights[1]) / total
            for m in metrics[1]
        }

    report_rows = F.array(
        *[
            F.when(
                is_present[label], build_row(str(label), metrics[label], support[label])
            )
            for label in CLASSES
        ],
        build_row(
            "accuracy",
            dict.fromkeys(
                metrics[1],
                (_confusion_column(0, 0) + _confusion_column(1, 1)) / total_support,
            ),
            total_support,
        ),
        build_row(
            "macro avg",
            average_metrics(
                {label: is_present[label].cast("int") for label in CLASSES}
            ),
            total_support,
        ),
        build_row("weighted avg", average_metrics(support), total_support),
    )
    return (
        _confusion_counts(scores_df, keys)
        .select(*keys, F.inline(report_rows))
        .filter(F.col("report_row").isNotNull())
    )


def roc_curve(scores_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one ROC point per distinct probability, used as an inclusive threshold for class 1."""
    return _cumulative_class_counts(scores_df, keys).select(
        *keys,
        F.col("probability").alias("threshold"),
        F.col("ups_so_far").alias("true_positives"),
        F.col("downs_so_far").alias("false_positives"),
        F.try_divide("ups_so_far", "ups_total").alias("tpr"),
        F.try_divide("downs_so_far", "downs_total").alias("fpr"),
    )


def classifier_metrics(scores_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute class 1 precision, recall and F1, exact ROC AUC and average precision for each candidate.

    Tied scores count half in the ROC AUC. Average precision is a step-wise sum, unlike MLlib's trapezoidal rule.
    An AUC is null when a class it requires is absent.
    """
    positives = F.col("ups")
    negatives = F.col("downs")
    cum_positives = F.col("ups_so_far")
    prediction = predicted_class()
    tp = F.sum(positives * prediction)
    predicted_positives = F.sum((positives + negatives) * prediction)
    total_positives = F.sum(positives)
    concordant_pairs = F.sum(negatives * (cum_positives - positives / 2))
    precision_sum = F.sum(
        positives * (cum_positives / (cum_positives + F.col("downs_so_far")))
    )
    return (
        _cumulative_class_counts(scores_df, keys)
        .groupBy(*keys)
        .agg(
            F.sum(positives + negatives).alias("row_count"),
            divide_or_zero(tp, predicted_positives).alias("precision_up"),
            divide_or_zero(tp, total_positives).alias("recall_up"),
            divide_or_zero(2 * tp, predicted_positives + total_positives).alias("f1"),
            F.try_divide(
                concordant_pairs, total_positives.cast("double") * F.sum(negatives)
            ).alias("roc_auc"),
            F.try_divide(precision_sum, total_positives).alias("pr_auc"),
        )
    )


def sketched_roc_curve(
    scores_df: DataFrame, keys: Sequence[str], steps: int = 100
) -> DataFrame:
    """Return ``steps + 1`` evenly spaced ROC points and the approximate AUC for candidates that have both classes.

    Each class is reduced to a fixed number of quantiles in one pass, and the curve is computed from those.
    """
    num_quantiles = _CURVE_QUANTILES
    scores_by_class = {
        f"class_{label}": F.when(F.col(LABEL) == label, F.col("probability"))
        for label in CLASSES
    }
    quantile_levels = [(i + 0.5) / num_quantiles for i in range(num_quantiles)]
    quantiles = F.array(
        *[
            sketches.sketched_quantiles(name, quantile_levels)
            for name in scores_by_class
        ]
    )
    quantiles_df = (
        sketches.sketch_groups(scores_df, keys, sketches.QUANTILES, scores_by_class)
        .filter(F.least(*map(sketches.sketched_count, scores_by_class)) > 0)
        .select(*keys, F.posexplode(quantiles).alias(LABEL, "of_class"))
        .select(*keys, LABEL, F.explode("of_class").alias("probability"))
    )
    # Each candidate now has at most two rows per quantile, so ordinary window functions are sufficient.
    candidate_window = Window.partitionBy(*keys)
    score_window = candidate_window.orderBy(F.col("probability").desc())
    positives = F.col("ups")
    negatives = F.col("downs")
    fp_start = F.col("_left")
    tp_start = F.col("_bottom")
    segments_df = (
        _count_by_score(quantiles_df, keys)
        .withColumns(
            {
                "_left": F.sum(negatives).over(score_window) - negatives,
                "_bottom": F.sum(positives).over(score_window) - positives,
            }
        )
        .withColumn(
            "approx_roc_auc",
            F.sum(negatives * (tp_start + positives / 2)).over(candidate_window)
            / num_quantiles**2,
        )
    )
    first_point = F.ceil(fp_start * steps / num_quantiles)
    last_point = F.when(fp_start + negatives == num_quantiles, steps).otherwise(
        F.ceil((fp_start + negatives) * steps / num_quantiles) - 1
    )
    point_no = F.col("point_no")
    tpr = (
        tp_start + positives * (point_no * num_quantiles / steps - fp_start) / negatives
    ) / num_quantiles
    return (
        segments_df.filter((negatives > 0) & (first_point <= last_point))
        .withColumn("point_no", F.explode(F.sequence(first_point, last_point)))
        .select(
            *keys,
            point_no.cast("int"),
            (point_no / steps).alias("fpr"),
            F.when(point_no == steps, 1.0).otherwise(tpr).alias("tpr"),
            "approx_roc_auc",
        )
    )


def _filter_scored(scores_df: DataFrame) -> DataFrame:
    return scores_df.filter(F.col("probability").isNotNull())


def _count_by_score(scores_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        _filter_scored(scores_df)
        .groupBy(*keys, "probability")
        .agg(
            F.count_if(F.col(LABEL) == 1).alias("ups"),
            F.count_if(F.col(LABEL) == 0).alias("downs"),
        )
    )


def _cumulative_class_counts(scores_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return running_totals(
        _count_by_score(scores_df, keys),
        keys,
        [F.col("probability").desc()],
        ["ups", "downs"],
    )


def _confusion_counts(scores_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per candidate with the four counts referenced by :func:`_confusion_column`."""
    counts = [
        F.count_if((F.col(LABEL) == actual) & (predicted_class() == predicted)).alias(
            f"_true_{actual}_called_{predicted}"
        )
        for actual in CLASSES
        for predicted in CLASSES
    ]
    return _filter_scored(scores_df).groupBy(*keys).agg(*counts)


def _confusion_column(actual: int, predicted: int) -> Column:
    return F.col(f"_true_{actual}_called_{predicted}")


def _class_metrics(label: int) -> dict[str, Column]:
    tp = _confusion_column(label, label)
    fn = _confusion_column(label, 1 - label)
    fp = _confusion_column(1 - label, label)
    return {
        "precision_score": divide_or_zero(tp, tp + fp),
        "recall_score": divide_or_zero(tp, tp + fn),
        "f1": divide_or_zero(2 * tp, 2 * tp + fn + fp),
    }
