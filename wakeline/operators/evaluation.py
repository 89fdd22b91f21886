"""Evaluation of anomaly detectors against analyst-labelled vessel-days."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number

from wakeline.functions.values import explode_records
from wakeline.operators.anomalies import ScoreSpread
from wakeline.operators.ordering import with_running_total
from wakeline.schema import DAY_KEY

# Split by vessel, holding out one ID in five, to prevent leakage between the training and test sets.
IS_HELD_OUT = "mmsi % 5 = 0"

RULE_SIGMA_CUTOFFS = (2, 3, 4, 5, 6)
THRESHOLD_SIGMA_CANDIDATES = tuple(step / 2 for step in range(11))


def build_day_labels(reviews: DataFrame) -> DataFrame:
    """Return one ``label`` per vessel-day with a verdict. Days with conflicting reviews are labelled anomalous."""
    labelled_reviews = reviews.filter("is_anomaly IS NOT NULL")
    return labelled_reviews.groupBy("mmsi", F.expr("track_day AS day")).agg(
        F.expr("max(is_anomaly) AS label")
    )


def classification_metrics(
    prediction_sql: str, filter_sql: str = "true"
) -> dict[str, str]:
    """Build SQL aggregates for the confusion matrix and derived metrics. A metric is null if its denominator is 0.

    The expressions expect pre-aggregated rows with a ``label``, any columns the conditions use, and a day ``count``.
    """
    is_predicted = f"coalesce({prediction_sql}, false)"
    tp, fp, fn, tn = (
        _count_days_sql(f"{filter_sql} AND {predicted} AND {actual}")
        for predicted in (is_predicted, f"NOT {is_predicted}")
        for actual in ("label = 1", "label != 1")
    )
    return {
        "tp": tp,
        "fp": fp,
        "fn": fn,
        "tn": tn,
        "accuracy": f"try_divide({tp} + {tn}, {tp} + {fp} + {fn} + {tn})",
        "precision": f"try_divide({tp}, {tp} + {fp})",
        "recall": f"try_divide({tp}, {tp} + {fn})",
        "f1": f"try_divide(2 * {tp}, 2 * {tp} + {fp} + {fn})",
    }


def evaluate_cutoffs(
    scores: DataFrame, labels: DataFrame, cutoffs: Sequence[int] = RULE_SIGMA_CUTOFFS
) -> DataFrame:
    """Return classification metrics for each cutoff ``k``, treating scores above it as predicted anomalies."""
    predictions = [
        (col("score") > k).alias(f"above_{index}") for index, k in enumerate(cutoffs)
    ]
    counts = scores.join(labels, list(DAY_KEY)).groupBy("label", *predictions).count()
    return counts.select(
        explode_records(
            {
                "k": lit(k),
                "labelled_days": _count_days_sql("true"),
                **classification_metrics(f"above_{index}"),
            }
            for index, k in enumerate(cutoffs)
        )
    )


def evaluate_flags(flags: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row with the classification metrics of ``is_anomaly`` and the ROC AUC of ``score``."""
    labelled = flags.join(labels, list(DAY_KEY))
    counts = labelled.groupBy("label", "is_anomaly").count()
    metrics = counts.selectExpr(
        f"{_count_days_sql('true')} AS labelled_days",
        f"{_count_days_sql('label = 1')} AS anomalous_days",
        *[
            f"{expr} AS {name}"
            for name, expr in classification_metrics("is_anomaly").items()
        ],
    )
    return metrics.withColumn("roc_auc", roc_auc(labelled).select("roc_auc").scalar())


def roc_auc(labelled: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``labelled_days`` and the exact ROC AUC per group.

    Pairwise comparison is avoided by counting the negatives below each distinct score. A single running total spans
    all groups, and the offset from preceding groups is subtracted at the end.
    """
    per_score = labelled.groupBy(*by, "score").agg(
        F.expr("count(*) AS days"),
        F.expr("count_if(label = 1) AS positives"),
        F.expr("count_if(label = 0) AS negatives"),
    )
    u_statistic_sql = "sum(positives * (so_far - negatives / 2)) - sum(positives) * double(min(so_far - negatives))"
    return (
        with_running_total(per_score, [*by, "score"], col("negatives"), "so_far")
        .groupBy(*by)
        .agg(
            F.expr("sum(days) AS labelled_days"),
            F.expr(
                f"try_divide({u_statistic_sql}, double(sum(positives)) * sum(negatives)) AS roc_auc"
            ),
        )
    )


def tune_threshold(
    scores: DataFrame,
    labels: DataFrame,
    sigma_candidates: Sequence[float] = THRESHOLD_SIGMA_CANDIDATES,
) -> DataFrame:
    """Compute training and test F1 for the threshold of each candidate ``k``, and mark the best by training F1."""
    score_stats = ScoreSpread.of(scores)
    thresholds = [
        lit(score_stats.threshold(k)).cast("double") for k in sigma_candidates
    ]
    predictions = [
        (col("score") > threshold).alias(f"above_{index}")
        for index, threshold in enumerate(thresholds)
    ]
    is_test = F.expr(IS_HELD_OUT).alias("is_test")
    counts = (
        scores.join(labels, list(DAY_KEY), "left")
        .groupBy("label", is_test, *predictions)
        .count()
    )
    trials = explode_records(
        {
            "k": lit(float(k)),
            "train_days": _count_days_sql("label IS NOT NULL AND NOT is_test"),
            "test_days": _count_days_sql("label IS NOT NULL AND is_test"),
            "threshold": thresholds[index],
            "flagged_days": _count_days_sql(f"above_{index}"),
            "train_f1": f"coalesce({classification_metrics(f'above_{index}', 'NOT is_test')['f1']}, 0D)",
            "test_f1": f"coalesce({classification_metrics(f'above_{index}', 'is_test')['f1']}, 0D)",
        }
        for index, k in enumerate(sigma_candidates)
    )
    return mark_best(counts.select(trials), [desc("train_f1"), desc("k")], "is_chosen")


def mark_best(
    trials: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Flag the top-ranked row by ``order_by``. ``trials`` should have one row per candidate setting."""
    return trials.withColumn(
        output_col, row_number().over(Window.orderBy(*order_by)) == 1
    )


def _count_days_sql(condition: str) -> str:
    return f"coalesce(sum(IF({condition}, count, 0)), 0)"
