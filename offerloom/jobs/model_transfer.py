"""Score each dataset with a conversion model fitted only on the other datasets (leave-one-dataset-out).

This provides scores for unlabelled datasets and measures how well the model generalizes on the labelled ones.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from offerloom.catalog import CUSTOMER_PRODUCT_KEY
from offerloom.errors import FitError, NotEnoughDataError
from offerloom.functions.arithmetic import indicator, total
from offerloom.functions.sql import (
    with_columns,
    case_when,
    named,
    in_list,
    select_columns,
)
from offerloom.operators.customers import deduplicate_customer_months
from offerloom.operators.learning import ConversionModel, with_labels
from offerloom.operators.lookup import SkewAwareLookup
from offerloom.operators.ranking import with_ranks
from offerloom.plans.monthly import score_feature_month, filter_feature_month
from offerloom.presets import SIGNALS
from offerloom.runtime import run_concurrently, materialize, create_small_table
from offerloom.settings import DEFAULTS, Settings
from offerloom.sources.inputs import Inputs
from offerloom.sources.schemas import CONVERSIONS, PROPENSITY, to_ddl
from offerloom.sources.table_folder import TableFolder

MODELS_TABLE = "transfer_models"
MODEL_COLUMNS = {
    "dataset": "string",
    "fitted_on": "array<string>",
    "train_rows": "bigint",
    "problem": "string",
    "intercept": "double",
    **{
        f"{signal}_{param}": "double"
        for signal in SIGNALS
        for param in ("mean", "deviation", "coefficient")
    },
}
_RESULT_COLUMNS = (
    *CUSTOMER_PRODUCT_KEY,
    "dataset",
    "has_product",
    "train_rows",
    "conversion_probability",
    "recommendation_rank",
)


def build_labelled_signals(inputs: Inputs, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the feature month's signals with any conversion labels and the dataset of each customer's propensities."""
    scores = score_feature_month(inputs, settings).select(
        *CUSTOMER_PRODUCT_KEY, "has_product", *SIGNALS
    )
    customer_datasets = deduplicate_customer_months(
        filter_feature_month(inputs.table(PROPENSITY), settings)
    )
    signals = scores.join(
        customer_datasets.select("customer_id", "dataset").hint("merge"), "customer_id"
    )
    return materialize(with_labels(signals, inputs.optional(CONVERSIONS)))


def fit(
    labelled: DataFrame,
    model_folder: TableFolder,
    dataset_names: Sequence[str] | None = None,
) -> None:
    """Fit and save a model per dataset from ``build_labelled_signals`` output, recording fit errors in ``problem``.

    Each model trains on the unheld products of all other datasets with conversions, so unlabelled datasets share one.
    """
    # Collect the datasets because each may need its own fit, which must be launched from the driver.
    aggregations = named(
        unheld="count_if(has_product = 0)", has_outcomes="max(converted) = 1"
    )
    dataset_stats = {
        row.dataset: row
        for row in labelled.dropna(subset="dataset")
        .groupBy("dataset")
        .agg(*aggregations)
        .collect()
    }
    sources_by_target = {
        name: tuple(
            source
            for source in sorted(dataset_stats)
            if source != name and dataset_stats[source].has_outcomes
        )
        for name in dataset_names or dataset_stats
    }

    def fit_model(sources: tuple[str, ...]) -> dict:
        metadata = {
            "fitted_on": list(sources),
            "train_rows": sum(dataset_stats[name].unheld for name in sources),
        }
        try:
            model = ConversionModel.fit(
                with_columns(
                    labelled.filter(in_list("dataset", sources)), split_name="'train'"
                )
            )
        except (NotEnoughDataError, FitError) as error:
            return metadata | {"problem": str(error)}
        params = {
            "mean": model.means,
            "deviation": model.deviations,
            "coefficient": model.coefficients,
        }
        signal_params = {
            f"{signal}_{param}": values[signal]
            for signal in SIGNALS
            for param, values in params.items()
        }
        return metadata | signal_params | {"intercept": model.intercept}

    source_sets = sorted(set(sources_by_target.values()))
    models_by_sources = dict(
        zip(
            source_sets,
            run_concurrently(
                labelled.sparkSession,
                [partial(fit_model, sources) for sources in source_sets],
            ),
        )
    )
    models = [
        models_by_sources[sources] | {"dataset": name}
        for name, sources in sources_by_target.items()
    ]
    columns = {
        column: [model.get(column) for model in models] for column in MODEL_COLUMNS
    }
    model_folder.write(
        MODELS_TABLE,
        create_small_table(labelled.sparkSession, columns, to_ddl(MODEL_COLUMNS)),
    )


def apply(
    labelled: DataFrame,
    model_folder: TableFolder,
    out: TableFolder,
    top_n: int,
    dataset_names: Sequence[str] | None = None,
) -> DataFrame:
    """Score ``build_labelled_signals`` output with the saved models; save scores, offers and hit rates; return scores.

    Labels are used only to compute hit rates. A dataset without a model gets null probabilities and no offers.
    """
    models = SkewAwareLookup(
        model_folder.read(MODELS_TABLE, MODEL_COLUMNS).drop("fitted_on"), ["dataset"]
    )
    logit = total(
        [
            "intercept",
            *(
                f"({signal} - {signal}_mean) / {signal}_deviation * {signal}_coefficient"
                for signal in SIGNALS
            ),
        ]
    )
    scored = models.attach(
        labelled.filter(in_list("dataset", dataset_names))
        if dataset_names
        else labelled
    )
    scored = with_columns(scored, conversion_probability=f"1 / (1 + exp(-{logit}))")
    ranked = with_ranks(
        scored,
        ["customer_id"],
        {"recommendation_rank": "conversion_probability"},
        top_n,
    )
    ranked = with_columns(
        ranked, recommendation_rank="if(intercept IS NULL, NULL, recommendation_rank)"
    )
    scores = out.write("transfer_scores", ranked.select(*_RESULT_COLUMNS, "converted"))
    offers = scores.filter("recommendation_rank IS NOT NULL").drop(
        "has_product", "train_rows", "converted"
    )
    out.write_all({"offers": offers, "hit_rates": _compute_hit_rates(scores, top_n)})
    return scores.drop("converted")


def _compute_hit_rates(scores: DataFrame, top_n: int) -> DataFrame:
    """Return each dataset's evaluation status and hit rates on converted products that were not already held."""
    is_new_conversion = "converted = 1 AND has_product = 0"
    hits = {
        f"hit_rate_at_{cutoff}": indicator(f"recommendation_rank <= {cutoff}")
        for cutoff in (1, top_n)
    }
    rates = {
        name: f"avg({hit}) FILTER (WHERE {is_new_conversion})"
        for name, hit in hits.items()
    }
    aggregations = named(
        rates,
        evaluated_conversions=f"count_if({is_new_conversion})",
        scored="count(conversion_probability)",
    )
    status_rules = [
        ("scored = 0", "'no_model'"),
        ("evaluated_conversions = 0", "'no_conversions'"),
    ]
    return select_columns(
        scores.groupBy("dataset").agg(*aggregations),
        "dataset",
        "evaluated_conversions",
        status=case_when(status_rules, "'evaluated'"),
        **{name: f"if(scored = 0, NULL, {name})" for name in rates},
    )


def model_transfer_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each product's conversion probability and rank from a model trained without the customer's dataset."""
    labelled = build_labelled_signals(Inputs(spark, data_dir), settings)
    out = TableFolder.at(spark, output_dir, "model-transfer")
    fit(labelled, out.subfolder("model"))
    return apply(labelled, out.subfolder("model"), out, settings.top_n)
