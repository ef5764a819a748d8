"""Binary classification metrics for conversion scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from offerloom.functions.arithmetic import to_fixed_point, magnitude_bucket, safe_divide
from offerloom.functions.sql import (
    constant_array,
    with_columns,
    literal,
    named,
    create_single_row_df,
    select_columns,
    inline_rows,
)
from offerloom.operators.ordering import with_running_totals
from offerloom.operators.reshape import melt, combine_summaries
from offerloom.runtime import materialize

DECISION_THRESHOLD = 0.5
MIN_PROBABILITY = 1e-15


def compute_ranking_metrics(df: DataFrame, score_columns: Sequence[str]) -> DataFrame:
    """Compute exact ROC AUC and average precision for each score column against ``converted``.

    Ties get half credit in the AUC. Both metrics use cumulative counts over the distinct scores, which avoids
    pairwise comparisons and binning.
    """
    melted = with_columns(
        melt(df, ["converted"], dict(zip(score_columns, score_columns))),
        level=to_fixed_point("value"),
    )
    threshold_stats = melted.groupBy("feature", "level").agg(
        *named(
            positives="count_if(converted = 1)",
            negatives="count_if(converted = 0)",
            positive_sum="sum(if(converted = 1, value, 0))",
            negative_sum="sum(if(converted = 0, value, 0))",
        )
    )
    cumulative_counts = with_running_totals(
        materialize(
            with_columns(threshold_stats, bucket=f"-{magnitude_bucket('level')}")
        ),
        ["feature"],
        "level DESC",
        {"positives_reached": "positives", "negatives_reached": "negatives"},
    )
    # Ensure every score column gets an output row, even if the input is empty.
    score_names = create_single_row_df(df.sparkSession).selectExpr(
        f"explode({constant_array(score_columns)}) AS feature"
    )
    precision_expr = "positives_reached / (positives_reached + negatives_reached)"
    concordant_pairs_expr = "sum(negatives * (positives_reached - positives / 2))"
    metric_exprs = named(
        row_count="coalesce(sum(positives + negatives), 0)",
        positives="coalesce(sum(positives), 0)",
        roc_auc=f"try_divide({concordant_pairs_expr}, double(sum(positives)) * sum(negatives))",
        average_precision=f"try_divide(sum(positives * ({precision_expr})), sum(positives))",
        mean_score_converted="try_divide(sum(positive_sum), sum(positives))",
        mean_score_other="try_divide(sum(negative_sum), sum(negatives))",
    )
    metrics = (
        cumulative_counts.unionByName(score_names, allowMissingColumns=True)
        .groupBy("feature")
        .agg(*metric_exprs)
    )
    return metrics.withColumnRenamed("feature", "score_name")


def compute_classifier_metrics(predictions: DataFrame) -> DataFrame:
    """Evaluate ``conversion_probability`` on unheld products in the test split, returning one row of metrics."""
    eligible = with_columns(
        predictions.filter("has_product = 0"),
        tested="split_name = 'test'",
        actual="converted = 1",
        predicted=f"conversion_probability >= {literal(DECISION_THRESHOLD)}",
    )
    true_class_prob_expr = (
        "if(actual, conversion_probability, 1 - conversion_probability)"
    )
    count_exprs = {
        "train_rows": "count_if(NOT tested)",
        "train_positives": "count_if(NOT tested AND actual)",
        "test_rows": "count_if(tested)",
        "test_positives": "count_if(tested AND actual)",
        "true_positives": "count_if(tested AND actual AND predicted)",
        "false_positives": "count_if(tested AND NOT actual AND predicted)",
        "false_negatives": "count_if(tested AND actual AND NOT predicted)",
        "true_negatives": "count_if(tested AND NOT actual AND NOT predicted)",
    }
    log_loss_expr = f"avg(-ln(greatest({true_class_prob_expr}, {literal(MIN_PROBABILITY)}))) FILTER (WHERE tested)"
    ranking_metrics = compute_ranking_metrics(
        eligible.filter("tested"), ["conversion_probability"]
    )
    return select_columns(
        combine_summaries(
            eligible.agg(*named(count_exprs, log_loss=log_loss_expr)),
            ranking_metrics.select("roc_auc", "average_precision"),
        ),
        *count_exprs,
        test_accuracy=safe_divide("true_positives + true_negatives", "test_rows"),
        test_precision=safe_divide(
            "true_positives", "true_positives + false_positives"
        ),
        test_recall=safe_divide("true_positives", "test_positives"),
        test_f1=safe_divide(
            "2 * true_positives",
            "2 * true_positives + false_positives + false_negatives",
        ),
        roc_auc="roc_auc",
        average_precision="average_precision",
        log_loss="log_loss",
    )


def build_confusion_matrix(metrics: DataFrame) -> DataFrame:
    """Reshape the counts from ``compute_classifier_metrics`` into a 2x2 confusion matrix."""
    rows = [
        {
            "actual_converted": "0",
            "predicted_no": "true_negatives",
            "predicted_yes": "false_positives",
        },
        {
            "actual_converted": "1",
            "predicted_no": "false_negatives",
            "predicted_yes": "true_positives",
        },
    ]
    return metrics.selectExpr(inline_rows(rows))
