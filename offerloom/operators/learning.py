"""Learn signal weights from the following month's conversions."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from offerloom.errors import FitError, NotEnoughDataError
from offerloom.functions.arithmetic import (
    indicator,
    multiply_by_fraction,
    total,
    zero_if_held,
    weighted_sum,
)
from offerloom.functions.sql import (
    array_expr,
    with_columns,
    literal,
    named,
    select_columns,
    inline_rows,
    map_value,
)
from offerloom.operators.conversions import (
    filter_exact_product_codes,
    aggregate_converted_products,
)
from offerloom.operators.ordering import compute_sample_cutoffs, is_sampled_expr
from offerloom.operators.quantiles import describe
from offerloom.operators.reshape import bitmask_contains, product_slot_expr
from offerloom.presets import HELD_REASON, SIGNAL_NAMES, SIGNALS
from offerloom.runtime import create_small_table

SPLITS = ("train", "test")
FIT_TOLERANCE = 1e-5
# The fit has failed to converge if any coefficient is further than this from the optimum.
LARGEST_CORRECTION = 0.05
MAX_ITERATIONS = 2_000
SCORE_COLUMNS = (
    "customer_id",
    "product_code",
    "has_product",
    "converted",
    "conversion_probability",
    "probability_score",
    "weighted_score",
    "recommendation_reason",
)

# Thresholds for what an explanation mentions: top-weighted signals, high propensity and high conversion probability.
MAX_EXPLAINED_SIGNALS = 3
MIN_EXPLAINED_WEIGHT = 0.05
HIGH_PROPENSITY = 0.60
HIGH_PROBABILITY_QUANTILE = 0.80


def with_labels(df: DataFrame, conversions: DataFrame) -> DataFrame:
    """Add ``converted`` to one month's customer-product rows, and ``customer_converted`` if any product was taken."""
    return derive_conversion_labels(with_converted_products(df, conversions))


def with_converted_products(df: DataFrame, conversions: DataFrame) -> DataFrame:
    """Add the set of products ``taken`` and ``customer_converted`` to long or packed rows."""
    joined = df.join(
        aggregate_converted_products(filter_exact_product_codes(conversions)),
        "customer_id",
        "left",
    )
    return with_columns(joined, customer_converted=indicator("taken > 0"))


def derive_conversion_labels(df: DataFrame) -> DataFrame:
    return with_columns(
        df,
        converted=f"coalesce({bitmask_contains('taken', product_slot_expr('product_code'))}, 0)",
    ).drop("taken")


def with_train_test_split(
    labelled: DataFrame,
    test_fraction: float,
    seed: int,
    customers: DataFrame | None = None,
) -> DataFrame:
    """Add ``split_name``, assigning all of a customer's rows to the same split.

    ``customers`` has one row per customer; if it is omitted, ``labelled`` should be materialized.
    The split is stratified by ``customer_converted``, unless a stratum has fewer than two customers. The test
    set gets exactly ``test_fraction`` of each stratum, rounded up.
    """
    if customers is None:
        customers = labelled.select("customer_id", "customer_converted").distinct()

    def collect_cutoffs(stratum: str) -> dict:
        test_size = f"ceil({multiply_by_fraction(test_fraction, 'group_size')})"
        rows = compute_sample_cutoffs(
            with_columns(customers, stratum=stratum), "stratum", test_size, seed
        ).collect()
        return {row.stratum: row for row in rows}

    cutoffs = collect_cutoffs("customer_converted")
    if any(row.group_size < 2 for row in cutoffs.values()):
        cutoffs = dict.fromkeys((0, 1), collect_cutoffs("0")[0])
    cutoff_exprs = {
        name: map_value(
            "customer_converted",
            {stratum: row[name] for stratum, row in cutoffs.items()},
        )
        for name in ("last_draw", "last_customer")
    }
    return with_columns(
        with_columns(labelled, cutoff_exprs),
        split_name=f"if({is_sampled_expr(seed)}, 'test', 'train')",
    ).drop(*cutoff_exprs)


def split_summary(split_df: DataFrame) -> DataFrame:
    """Return sizes and conversion rates for the train and test splits, even if one is empty."""
    per_customer = split_df.groupBy("customer_id", "split_name").agg(
        *named(
            row_count="count(*)",
            eligible_rows="count_if(has_product = 0)",
            positive_rows="count_if(converted = 1)",
            eligible_positives="count_if(has_product = 0 AND converted = 1)",
        )
    )
    count_columns = ("customers", "row_count", "eligible_rows", "positive_rows")
    totals = {
        f"{split}_{name}": f"coalesce(sum({name}) FILTER (WHERE split_name = '{split}'), 0)"
        for split in SPLITS
        for name in (*count_columns, "eligible_positives")
    }
    unpivot_expr = inline_rows(
        {
            "split_name": literal(split),
            **{name: f"{split}_{name}" for name in count_columns},
            "eligible_positive_rate": f"try_divide({split}_eligible_positives, {split}_eligible_rows)",
        }
        for split in SPLITS
    )
    return (
        with_columns(per_customer, customers="1")
        .agg(*named(totals))
        .selectExpr(unpivot_expr)
    )


@dataclass(frozen=True)
class ConversionModel:
    """Logistic regression model that predicts conversion from standardised signals."""

    means: dict[str, float]
    deviations: dict[str, float]
    coefficients: dict[str, float]
    intercept: float

    @classmethod
    def fit(
        cls, split_df: DataFrame, signals: Sequence[str] = SIGNALS
    ) -> "ConversionModel":
        """Fit with balanced class weights on the training split, excluding products the customer already holds.

        The objective is the weighted *sum* of log losses plus an L2 penalty of half the sum of squared coefficients.
        """
        train_df = split_df.filter("split_name = 'train' AND has_product = 0")
        moments = {
            x: f"array(avg({x}), if(min({x}) < max({x}), stddev_pop({x}), 1D))"
            for x in signals
        }
        stats = train_df.agg(
            *named(moments, rows="count(*)", positives="count_if(converted = 1)")
        ).first()
        num_rows = stats["rows"]
        num_positives = stats["positives"]
        if not 0 < num_positives < num_rows:
            raise NotEnoughDataError(
                f"training needs both classes, but {num_positives} of its {num_rows} rows converted"
            )

        means = {name: stats[name][0] for name in signals}
        stddevs = {name: stats[name][1] for name in signals}
        weight_expr = f"{num_rows} / (2D * if(converted = 1, {num_positives}, {num_rows - num_positives}))"
        examples = train_df.select(
            array_to_vector(expr(array_expr(_standardise_exprs(means, stddevs)))).alias(
                "features"
            ),
            *named(label="double(converted)", weight=weight_expr),
        )
        # MLlib minimises the weighted mean loss, so the penalty is divided by the total weight, which is `num_rows`.
        model = LogisticRegression(
            weightCol="weight",
            regParam=1 / num_rows,
            standardization=False,
            tol=FIT_TOLERANCE,
            maxIter=MAX_ITERATIONS,
        ).fit(examples)
        coefficients = dict(zip(signals, model.coefficients.toArray().tolist()))
        return cls(means, stddevs, coefficients, model.intercept)._verified(
            with_columns(train_df, weight=weight_expr)
        )

    def _verified(self, train_df: DataFrame) -> "ConversionModel":
        """Refine the model with one Newton step, raising ``FitError`` if the step size indicates non-convergence."""
        terms = [*_standardise_exprs(self.means, self.deviations), "1D"]
        residuals = select_columns(
            self.score(train_df),
            x=array_expr(terms),
            error="weight * (conversion_probability - converted)",
            spread="weight * conversion_probability * (1 - conversion_probability)",
        )
        hessian_row = array_expr(
            f"sum(spread * value * x[{i}])" for i in range(len(terms))
        )
        by_term = residuals.selectExpr("*", "posexplode(x) AS (place, value)").groupBy(
            "place"
        )
        _, gradient, hessian = zip(
            *sorted(
                by_term.agg(
                    *named(slope="sum(error * value)", row=hessian_row)
                ).collect()
            )
        )

        solution = np.array([*self.coefficients.values(), self.intercept])
        penalty = np.diag([1.0] * len(self.coefficients) + [0.0])
        step = np.linalg.lstsq(
            np.array(hessian) + penalty, gradient + penalty @ solution, rcond=None
        )[0]
        if not np.abs(step).max() <= LARGEST_CORRECTION:
            raise FitError(
                f"the conversion model did not converge: a coefficient is off by {np.abs(step).max():.3g}"
            )
        # Rounding keeps the coefficient of a constant signal at exactly 0.
        *coefficients, intercept = (solution - step.round(12)).tolist()
        return replace(
            self,
            coefficients=dict(zip(self.coefficients, coefficients)),
            intercept=intercept,
        )

    @property
    def absolute_weights(self) -> dict[str, float]:
        return _normalise_to_shares(
            {name: abs(value) for name, value in self.coefficients.items()}
        )

    @property
    def has_positive_coefficient(self) -> bool:
        return max(self.coefficients.values()) > 0

    @property
    def weights(self) -> dict[str, float]:
        """Blend weights that sum to 1, from the positive coefficients or, if there are none, from absolute values."""
        if self.has_positive_coefficient:
            return _normalise_to_shares(
                {name: max(value, 0.0) for name, value in self.coefficients.items()}
            )
        return self.absolute_weights

    def coefficient_table(self, spark: SparkSession) -> DataFrame:
        columns = {
            "signal_name": [*self.coefficients, "intercept"],
            "train_mean": [*self.means.values(), None],
            "train_deviation": [*self.deviations.values(), None],
            "coefficient": [*self.coefficients.values(), self.intercept],
        }
        return create_small_table(spark, columns)

    def weight_table(self, spark: SparkSession) -> DataFrame:
        method = (
            "positive_coefficients_only"
            if self.has_positive_coefficient
            else "absolute_coefficients_fallback"
        )
        columns = {
            "signal_name": list(self.coefficients),
            "coefficient": list(self.coefficients.values()),
            "absolute_weight": list(self.absolute_weights.values()),
            "signal_weight": list(self.weights.values()),
            "weighting_method": [method] * len(self.coefficients),
            "raises_conversion": [value >= 0 for value in self.coefficients.values()],
        }
        return create_small_table(spark, columns)

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``conversion_probability`` and the two scores used to rank products."""
        terms = dict(
            zip(
                _standardise_exprs(self.means, self.deviations),
                self.coefficients.values(),
            )
        )
        probability = (
            f"1 / (1 + exp(-{total([literal(self.intercept), weighted_sum(terms)])}))"
        )
        return with_columns(
            df,
            conversion_probability=probability,
            probability_score=zero_if_held(probability),
            weighted_score=zero_if_held(weighted_sum(self.weights)),
        )

    def explain(self, scored: DataFrame) -> DataFrame:
        """Add ``recommendation_reason`` to the output of ``score``."""
        top_signals = sorted(self.weights, key=self.weights.get, reverse=True)[
            :MAX_EXPLAINED_SIGNALS
        ]
        names = [
            SIGNAL_NAMES.get(name, name)
            for name in top_signals
            if self.weights[name] > MIN_EXPLAINED_WEIGHT
        ]
        prefix = (
            f"ML-weighted score driven by: {', '.join(names)}"
            if names
            else "ML-weighted score"
        )
        quantiles = describe(
            scored, ["conversion_probability"], {"high": HIGH_PROBABILITY_QUANTILE}
        ).first()
        parts = (
            literal(prefix),
            f"if(propensity_score >= {literal(HIGH_PROPENSITY)}, 'high propensity', NULL)",
            f"if(conversion_probability >= {literal(quantiles and quantiles.high)}, 'high ML conversion probability', NULL)",
        )
        reason = f"if(has_product = 1, {literal(HELD_REASON)}, concat_ws('; ', {', '.join(parts)}))"
        return with_columns(scored, recommendation_reason=reason)


def _standardise_exprs(means: dict[str, float], stddevs: dict[str, float]) -> list[str]:
    return [
        f"(({name} - {literal(mean)}) / {literal(stddevs[name])})"
        for name, mean in means.items()
    ]


def _normalise_to_shares(weights: dict[str, float]) -> dict[str, float]:
    total_weight = sum(weights.values())
    return {
        name: weight / total_weight if total_weight else 0.0
        for name, weight in weights.items()
    }
