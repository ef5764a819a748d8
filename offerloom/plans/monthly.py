"""Build the customer-month feature tables and their scores from raw inputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from offerloom.functions.sql import literal, in_list
from offerloom.operators import scores
from offerloom.operators.clicks import build_packed_click_features
from offerloom.operators.codes import CategoryEncoder
from offerloom.operators.customers import customer_features
from offerloom.operators.holdings import pack_holdings
from offerloom.operators.learning import (
    derive_conversion_labels,
    with_labels,
    with_converted_products,
    with_train_test_split,
)
from offerloom.operators.propensity import pack_propensity
from offerloom.operators.segments import SEGMENT_COLUMNS, with_segment_key
from offerloom.operators.spine import join_customer_months, build_model_months
from offerloom.operators.transactions import build_packed_transaction_features
from offerloom.presets import (
    DIGITAL_INTENT_WEIGHTS,
    SIGNALS,
    TRANSACTION_INTEREST_WEIGHTS,
)
from offerloom.runtime import run_concurrently, materialize
from offerloom.settings import Settings
from offerloom.sources.inputs import Inputs
from offerloom.sources.schemas import (
    CLICKS,
    DEMOGRAPHICS,
    HOLDINGS,
    LEDGER,
    LOGINS,
    PROPENSITY,
    TRANSACTIONS,
)

HYBRID_INPUTS = (PROPENSITY, HOLDINGS, TRANSACTIONS, CLICKS, DEMOGRAPHICS, LEDGER)

_TRAINING_COLUMNS = (
    "customer_id",
    "month_period",
    "product_code",
    "has_product",
    *SIGNALS,
    "hybrid_score",
)


def _rows(inputs: Inputs, table_name: str, months: Sequence[str] | None) -> DataFrame:
    return (
        inputs.table(table_name)
        if months is None
        else inputs.table(table_name).filter(in_list("month_period", months))
    )


def build_monthly_holdings(inputs: Inputs, *feature_dfs: DataFrame) -> DataFrame:
    """Join propensity scores, holdings and ``feature_dfs`` on customer and month."""
    inputs.open(PROPENSITY, HOLDINGS)
    return build_model_months(
        pack_propensity(inputs.table(PROPENSITY)),
        pack_holdings(inputs.table(HOLDINGS)),
        *feature_dfs,
    )


def build_activity_features(
    inputs: Inputs, months: Sequence[str] | None = None
) -> list[DataFrame]:
    """Build the packed transaction and click features used by the signals, optionally filtered to ``months``."""
    return [
        build_packed_transaction_features(
            _rows(inputs, TRANSACTIONS, months), TRANSACTION_INTEREST_WEIGHTS
        ),
        build_packed_click_features(
            _rows(inputs, CLICKS, months), DIGITAL_INTENT_WEIGHTS
        ),
    ]


def build_profile_features(
    inputs: Inputs, encoder: CategoryEncoder | None = None
) -> DataFrame:
    """Build the customer features, encoding categorical columns with ``encoder`` if given."""
    inputs.open(DEMOGRAPHICS, LEDGER, LOGINS)
    return customer_features(
        inputs.table(DEMOGRAPHICS), inputs.table(LEDGER), inputs.table(LOGINS), encoder
    )


def build_segment_codes(inputs: Inputs) -> CategoryEncoder:
    return CategoryEncoder(inputs.table(DEMOGRAPHICS), SEGMENT_COLUMNS)


def build_scoring_features(inputs: Inputs) -> DataFrame:
    """Build the customer-month features for both the baseline and hybrid scores."""
    inputs.open(*HYBRID_INPUTS, LOGINS)
    return build_monthly_holdings(
        inputs,
        *build_activity_features(inputs),
        with_segment_key(build_profile_features(inputs)),
    )


def build_hybrid_features(
    inputs: Inputs, months: Sequence[str] | None = None, store_history: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Return the hybrid score features, optionally filtered to ``months``, and the full holdings history.

    Events and profiles make up most of the data, so they are read only for the requested months. Set ``store_history``
    when using both results to avoid computing the holdings twice.
    """

    def build_profiles() -> DataFrame:
        return with_segment_key(
            customer_features(
                _rows(inputs, DEMOGRAPHICS, months), _rows(inputs, LEDGER, months)
            )
        )

    def build_history() -> DataFrame:
        return (
            materialize(build_monthly_holdings(inputs))
            if store_history
            else build_monthly_holdings(inputs)
        )

    inputs.open(*HYBRID_INPUTS)
    activity_dfs, history_df, profiles_df = run_concurrently(
        inputs.spark,
        [
            lambda: build_activity_features(inputs, months),
            build_history,
            build_profiles,
        ],
    )
    filtered_df = (
        history_df
        if months is None
        else history_df.filter(in_list("month_period", months))
    )
    return join_customer_months(filtered_df, *activity_dfs, profiles_df), history_df


def hybrid_scores(inputs: Inputs) -> DataFrame:
    features_df, _ = build_hybrid_features(inputs)
    return scores.hybrid_scoring(features_df).scores


def score_feature_month(inputs: Inputs, settings: Settings) -> DataFrame:
    """Compute ``hybrid_scores`` for the feature month without reading events or profiles from other months."""
    return scores.hybrid_scoring(
        *build_hybrid_features(inputs, [settings.feature_month], store_history=True)
    ).scores


def filter_feature_month(df: DataFrame, settings: Settings) -> DataFrame:
    return df.filter(f"month_period = {literal(settings.feature_month)}")


def build_training_table(
    hybrid_scores_df: DataFrame, conversions_df: DataFrame, settings: Settings
) -> DataFrame:
    """Return the feature month's signals with conversion labels and each customer's train/test assignment."""
    labelled_df = materialize(
        with_labels(
            filter_feature_month(hybrid_scores_df, settings).select(*_TRAINING_COLUMNS),
            conversions_df,
        )
    )
    return with_train_test_split(labelled_df, settings.test_share, settings.seed)


def build_training_table_from_inputs(
    inputs: Inputs, conversions_df: DataFrame, settings: Settings
) -> DataFrame:
    """Like ``build_training_table``, but without saved scores. Labels and the split are computed at customer grain."""
    features_df, history_df = build_hybrid_features(
        inputs, [settings.feature_month], store_history=True
    )
    scoring = scores.hybrid_scoring(
        with_converted_products(features_df, conversions_df),
        history_df,
        ["taken", "customer_converted"],
    )
    labelled_df = derive_conversion_labels(scoring.scores).select(
        *_TRAINING_COLUMNS, "converted", "customer_converted"
    )
    return materialize(
        with_train_test_split(
            labelled_df, settings.test_share, settings.seed, scoring.months
        )
    )
