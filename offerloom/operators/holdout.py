"""Leave-one-out validation without labels: hold out one of a customer's products and measure how each model ranks it.

Scores are not recomputed after the holdout, so the metrics compare models with each other; they don't forecast sales.
"""

from pyspark.sql import DataFrame

from offerloom.catalog import CUSTOMER_MONTH_KEY, PRODUCTS
from offerloom.functions.arithmetic import to_fixed_point, indicator, total
from offerloom.functions.sql import (
    with_columns,
    literal,
    named,
    select_columns,
    inline_rows,
    struct_of,
)

# Maps each evaluated model to its unmasked score column.
HOLDOUT_MODELS = {
    "propensity_only": "propensity_score",
    "baseline_digital_txn": "digital_txn_score",
    "segment_affinity": "segment_affinity_score_norm",
    "cooccurrence": "cooccurrence_score_norm",
    "hybrid": "hybrid_raw_score",
}
HOLDOUT_COLUMNS = ("has_product", *HOLDOUT_MODELS.values())
HOLDOUT_CUTOFFS = (1, 2, 3, 5)


def with_holdout_target(customer_months: DataFrame) -> DataFrame:
    """Keep packed customer-months with at least two held products, and pick one by hash as the holdout target."""

    def candidate_expr(slot: int, code: str) -> str:
        hash_expr = f"md5(concat_ws('|', customer_id, month_period, '{code}'))"
        candidate = struct_of(
            {"draw": hash_expr, "code": literal(code), "slot": str(slot)}
        )
        return f"if(has_product[{slot}] = 1, {candidate}, NULL)"

    held_count = total(f"has_product[{slot}]" for slot in range(len(PRODUCTS)))
    candidates = ", ".join(
        candidate_expr(slot, code) for slot, code in enumerate(PRODUCTS)
    )
    targets = with_columns(
        customer_months.filter(f"{held_count} >= 2"), target=f"least({candidates})"
    )
    return with_columns(
        targets, target_product="target.code", target_slot="target.slot"
    )


def holdout_ranks(packed_scores: DataFrame) -> DataFrame:
    """Return the holdout target's score and rank among the unheld products, per customer, month and model."""
    customer_months = with_holdout_target(packed_scores)
    model_rows = inline_rows(
        {
            "model_name": literal(model),
            "score": column,
            "target_score": f"{column}[target_slot]",
        }
        for model, column in HOLDOUT_MODELS.items()
    )

    def outranks_target(slot: int, code: str) -> str:
        candidate_score = to_fixed_point(f"score[{slot}]")
        target_score = to_fixed_point("target_score")
        ranks_higher = f"{candidate_score} > {target_score} OR ({candidate_score} = {target_score} AND '{code}' < target_product)"
        return indicator(f"has_product[{slot}] = 0 AND ({ranks_higher})")

    return select_columns(
        customer_months.selectExpr(
            *CUSTOMER_MONTH_KEY, "has_product", "target_product", model_rows
        ),
        *CUSTOMER_MONTH_KEY,
        "model_name",
        "target_product",
        "target_score",
        target_rank=f"1 + {total(outranks_target(slot, code) for slot, code in enumerate(PRODUCTS))}",
    )


def holdout_metrics(ranks: DataFrame) -> DataFrame:
    """Return hit rates, mean reciprocal rank and mean rank of the holdout targets, one row per model and metric."""
    metrics = {
        f"hit_rate_at_{cutoff}": f"avg({indicator(f'target_rank <= {cutoff}')})"
        for cutoff in HOLDOUT_CUTOFFS
    }
    metrics |= {"mrr": "avg(1 / target_rank)", "mean_target_rank": "avg(target_rank)"}
    return (
        ranks.groupBy("model_name")
        .agg(*named(metrics, evaluated_customer_months="count(*)"))
        .unpivot(
            ["model_name", "evaluated_customer_months"], None, "metric", "metric_value"
        )
        .select("model_name", "metric", "metric_value", "evaluated_customer_months")
    )
