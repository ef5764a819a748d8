"""Backtest three recommenders on point-in-time data, evaluating each month's offers against next month's take-ups.

This needs no reported conversions, and shows whether a recommender consistently outperforms the others over time.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from offerloom.catalog import CUSTOMER_PRODUCT_KEY
from offerloom.errors import NotEnoughDataError
from offerloom.functions.sql import with_columns, literal, create_empty_df
from offerloom.operators import hit_rates, scores
from offerloom.operators.cooccurrence import with_monthly_portfolio
from offerloom.operators.holdings import take_ups
from offerloom.operators.profiles import with_macro_cluster
from offerloom.operators.reshape import union_with_label, union_all
from offerloom.operators.snapshot import get_holding_months
from offerloom.plans import lookalikes, monthly
from offerloom.runtime import run_concurrently, store_with_row_count, materialize
from offerloom.settings import DEFAULTS, Settings
from offerloom.sources.inputs import Inputs
from offerloom.sources.table_folder import TableFolder

MODELS = ("cluster_knn", "hybrid", "propensity")
MAX_CONCURRENT_MONTHS = 4
_COUNT_COLUMNS = ("recommendation_rows", "take_ups", "take_up_customers")


def next_month(month: str) -> str:
    year, month_number = map(int, month.split("-"))
    return f"{year + month_number // 12:04d}-{month_number % 12 + 1:02d}"


def run(
    inputs: Inputs,
    out: TableFolder,
    settings: Settings = DEFAULTS,
    months: Sequence[str] | None = None,
) -> DataFrame:
    """Return hit rates for ``months``, defaulting to every month where both it and the next month have holdings.

    Each month's ``offers``, ``take_ups`` and ``hit_rates`` are written to its subfolder; other months are untouched.
    """
    inputs.open(*monthly.HYBRID_INPUTS, *lookalikes.SNAPSHOT_INPUTS)
    holdings = lookalikes.holdings(inputs)
    tables = lookalikes.load_customer_tables(inputs, settings)
    holding_months = get_holding_months(holdings, tables.demographics)
    valid_months = [
        month for month in holding_months if next_month(month) in holding_months
    ]
    if invalid_months := sorted(set(months or ()) - set(valid_months)):
        raise NotEnoughDataError(
            f"there are no holdings for {invalid_months[0]} or for the month after it"
        )
    schema = {
        **dict.fromkeys(("month_period", "model_name"), "string"),
        **dict.fromkeys(_COUNT_COLUMNS, "bigint"),
        **dict.fromkeys([*hit_rates.hit_rate_columns(settings.top_n), "mrr"], "double"),
    }

    def evaluate_month(month: str) -> DataFrame:
        snapshot = tables.until(month).in_month(holdings, month, holding_months[month])
        folder = out.subfolder(month)
        saved = folder.write_all(
            {
                "offers": partial(_build_offers, inputs, snapshot, month, settings),
                "take_ups": take_ups(holdings, month, next_month(month)),
            }
        )
        rates = with_columns(
            _compute_hit_rates(saved["take_ups"], saved["offers"], settings.top_n),
            month_period=literal(month),
        )
        return folder.write("hit_rates", rates.select(*schema))

    selected_months = valid_months if months is None else sorted(set(months))
    results = run_concurrently(
        inputs.spark,
        [partial(evaluate_month, month) for month in selected_months],
        MAX_CONCURRENT_MONTHS,
    )
    return union_all([create_empty_df(inputs.spark, schema), *results])


def _build_offers(
    inputs: Inputs, snapshot: DataFrame, month: str, settings: Settings
) -> DataFrame:
    """Return the offers that each model would have made in ``month``."""

    def build_knn_offers() -> DataFrame:
        return lookalikes.build_macro_cluster_offers(
            store_with_row_count(materialize, with_macro_cluster(snapshot)), settings
        )

    def build_rule_offers() -> list[DataFrame]:
        features, history = monthly.build_hybrid_features(
            inputs, [month], store_history=True
        )
        return [
            scores.hybrid_offers(
                scores.hybrid_scoring(with_monthly_portfolio(features)).scores,
                settings.top_n,
            ),
            scores.select_propensity_offers(
                history.filter(f"month_period = {literal(month)}"), settings.top_n
            ),
        ]

    knn_offers, rule_offers = run_concurrently(
        inputs.spark, [build_knn_offers, build_rule_offers]
    )
    ranked = (
        offers.select(*CUSTOMER_PRODUCT_KEY, "recommendation_rank")
        for offers in (knn_offers, *rule_offers)
    )
    return union_with_label(dict(zip(MODELS, ranked)), "model_name")


def _compute_hit_rates(
    take_up_pairs: DataFrame, offers: DataFrame, top_n: int
) -> DataFrame:
    rates = hit_rates.hit_rates_per_model(take_up_pairs, offers, MODELS, top_n)
    count_exprs = dict(
        zip(
            _COUNT_COLUMNS,
            ("coalesce(count, 0)", "evaluated_conversions", "converted_customers"),
        )
    )
    return with_columns(
        rates.join(offers.groupBy("model_name").count(), "model_name", "left"),
        count_exprs,
    )


def walk_forward_backtest_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return hit rates per past month and recommender, measured against products taken up the following month."""
    return run(
        Inputs(spark, data_dir),
        TableFolder.at(spark, output_dir, "walk-forward"),
        settings,
    )
