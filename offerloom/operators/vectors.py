"""Customer feature vectors for similarity search and clustering.

A vector has three parts: holding flags, standardised numeric features and one-hot encoded categories. Each is scaled
by the square root of its group's weight so that the weight applies to squared distances. The compact representation
stores the first two parts in ``numbers`` and the one-hot indices in ``levels``, and is a fifth of the dense size.
"""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, fields
from itertools import accumulate, count

from pyspark.sql import DataFrame, SparkSession

from offerloom.catalog import FLAG_COLUMNS
from offerloom.functions.arithmetic import clip
from offerloom.functions.cleaning import fill_missing_category
from offerloom.functions.sql import (
    array_expr,
    constant_array,
    typed_literal,
    with_columns,
    literal,
    select_columns,
    quoted,
)
from offerloom.operators import outliers
from offerloom.operators.feature_groups import (
    CATEGORICAL,
    get_column_groups,
    numeric_columns,
    text_columns,
    get_usable_levels,
)
from offerloom.operators.kernels import VectorLayout
from offerloom.operators.reshape import product_bitmask
from offerloom.operators.summary import MEDIAN, QuantileBound, Distribution, Summary
from offerloom.presets import GROUP_WEIGHTS
from offerloom.runtime import row_count, create_small_table
from offerloom.settings import DEFAULTS, Settings

# A standard deviation below this fraction of the mean is rounding error, so the feature is treated as constant.
_EPSILON = 1e-12


@dataclass(frozen=True)
class Scaling:
    """Parameters for transforming one column: impute nulls with ``fill``, then clip, centre and scale."""

    factor: float
    mean: float = 0.0
    fill: float = 0.0
    low: float = -math.inf
    high: float = math.inf


@dataclass(frozen=True)
class FeatureSet:
    """Feature definitions for a customer table: each column's group and the levels of usable categorical columns."""

    groups: dict[str, str]
    levels: dict[str, list[str]]

    @classmethod
    def of(cls, customers: DataFrame, settings: Settings = DEFAULTS) -> "FeatureSet":
        return cls(
            get_column_groups(customers),
            get_usable_levels(customers, settings.max_levels),
        )

    @property
    def number_columns(self) -> list[str]:
        return [name for name, group in self.groups.items() if group != CATEGORICAL]

    @property
    def names(self) -> list[str]:
        """Feature names in vector index order."""
        return self.number_columns + [
            f"{name}={level}"
            for name, levels in self.levels.items()
            for level in levels
        ]

    def group_of(self, name: str) -> str:
        return self.groups.get(name, CATEGORICAL)

    @property
    def layout(self) -> VectorLayout:
        return VectorLayout(len(self.names), math.sqrt(GROUP_WEIGHTS[CATEGORICAL]))

    @property
    def stored_places(self) -> str:
        """SQL expression for the vector indices populated by a customer's ``numbers`` and ``levels``."""
        return f"concat({constant_array(range(len(self.number_columns)))}, levels)"

    # Zip the columns with a constant array of their parameters. One expression per column gives the same result, but
    # the generated code exceeds the JVM's JIT compilation size limit and runs three times slower.

    def scaled_numbers(self, scalings: Sequence[Scaling]) -> str:
        raw_values = array_expr(
            f"double({quoted(name)})" for name in self.number_columns
        )
        data_type = f"array<struct<{', '.join(f'{field.name} double' for field in fields(Scaling))}>>"
        parameters = typed_literal([asdict(scaling) for scaling in scalings], data_type)
        clipped = clip("coalesce(x, s.fill)", "s.low", "s.high")
        return f"zip_with({raw_values}, {parameters}, (x, s) -> ({clipped} - s.mean) * s.factor)"

    @property
    def level_places(self) -> str:
        levels = self.levels
        if not levels:
            return "CAST(array() AS ARRAY<INT>)"
        offsets = accumulate(
            map(len, levels.values()), initial=len(self.number_columns)
        )
        index_maps = [
            dict(zip(names, count(offset)))
            for offset, names in zip(offsets, levels.values())
        ]
        lookup_expr = f"(x, places) -> coalesce(try_element_at(places, {fill_missing_category('x')}), -1)"
        return f"zip_with({array_expr(map(quoted, levels))}, {typed_literal(index_maps, 'array<map<string, int>>')}, {lookup_expr})"

    def sparse_matrix(self, vectors: DataFrame, *extra_columns: str) -> DataFrame:
        """Return one sparse vector per customer as indices (``places``) and ``values``; all other entries are 0."""
        values = f"concat(numbers, array_repeat({literal(self.layout.level_value)}, {len(self.levels)}))"
        return select_columns(
            vectors,
            "customer_id",
            *extra_columns,
            places=self.stored_places,
            values=values,
        )

    def index(self, spark: SparkSession) -> DataFrame:
        """Return a lookup table from vector index to feature name and group."""
        groups = [self.group_of(name) for name in self.names]
        columns = {
            "place": range(len(groups)),
            "feature": self.names,
            "feature_group": groups,
        }
        return create_small_table(
            spark, columns, "place int, feature string, feature_group string"
        )

    def metadata(self, spark: SparkSession) -> DataFrame:
        """Return the weight and features of each group, including empty groups."""
        names_per_group = [
            [name for name in self.names if self.group_of(name) == group]
            for group in GROUP_WEIGHTS
        ]
        columns = {
            "feature_group": list(GROUP_WEIGHTS),
            "group_weight": list(GROUP_WEIGHTS.values()),
            "names": names_per_group,
        }
        table = create_small_table(spark, columns)
        return select_columns(
            table,
            "feature_group",
            "group_weight",
            feature_count="size(names)",
            feature_names="names",
        )


@dataclass(frozen=True)
class FeatureSpace:
    """A feature set with scaling parameters fitted on a customer table for one or more outlier methods."""

    features: FeatureSet
    scalings: dict[str, list[Scaling]]
    summary: Summary
    cuts: dict[str, QuantileBound]
    customer_count: int

    @classmethod
    def fit(
        cls, customers: DataFrame, methods: Sequence[str], settings: Settings = DEFAULTS
    ) -> "FeatureSpace":
        """Fit from a single summary of a materialized customer table. Numeric values must be finite or null."""
        quantiles = {
            name: QuantileBound(probability)
            for name, probability in outliers.get_quantile_probabilities(
                settings
            ).items()
        }
        iqr_fences = [
            QuantileBound(quantiles[name].share, outliers.IQR_MULTIPLIER)
            for name in ("p25", "p75")
        ]
        clip_bounds = {
            "iqr": iqr_fences,
            "quantile": [quantiles["p_low"], quantiles["p_high"]],
            "none": [],
        }
        required_bounds = [
            *quantiles.values(),
            *(bound for method in methods for bound in clip_bounds[method]),
        ]
        columns = numeric_columns(customers), text_columns(customers)
        summary = Summary.of(customers, *columns, required_bounds, settings.max_levels)

        levels = {
            name: sorted(level_counts)
            for name, level_counts in summary.level_sizes.items()
        }
        features = FeatureSet(get_column_groups(customers), levels)
        numeric_features = [
            (features.groups[name], summary.distributions.get(name))
            for name in features.number_columns
        ]
        scalings = {
            method: [
                _fit_scaling(*feature, clip_bounds[method])
                for feature in numeric_features
            ]
            for method in methods
        }
        return cls(features, scalings, summary, quantiles, row_count(customers))

    def statistics(self, spark: SparkSession) -> DataFrame:
        """Return quantiles, min, max and fill value per numeric feature, as in ``outliers.compute_feature_statistics``."""
        distributions = self.summary.distributions
        quantiles = self.cuts | {
            "min_value": QuantileBound(0),
            "max_value": QuantileBound(1),
            "fill_value": MEDIAN,
        }
        columns = {
            name: [distribution.at(bound) for distribution in distributions.values()]
            for name, bound in quantiles.items()
        }
        schema = ", ".join(
            ["feature string", *(f"{name} double" for name in quantiles)]
        )
        return create_small_table(
            spark, {"feature": list(distributions), **columns}, schema
        )

    @property
    def layout(self) -> VectorLayout:
        return self.features.layout

    def with_vectors(self, customers: DataFrame, method: str) -> DataFrame:
        """Add the ``numbers`` and ``levels`` vector columns and a ``holdings`` bitmask of held products."""
        holdings = product_bitmask(FLAG_COLUMNS.values())
        scaled_expr = self.features.scaled_numbers(self.scalings[method])
        return with_columns(
            customers,
            numbers=scaled_expr,
            levels=self.features.level_places,
            holdings=holdings,
        )

    def long_matrix(
        self, customers: DataFrame, value_columns: dict[str, str]
    ) -> DataFrame:
        """Return one row per customer and stored feature, with a value column for each outlier method."""
        features = self.features
        scaled_exprs = {
            column: features.scaled_numbers(self.scalings[method])
            for column, method in value_columns.items()
        }
        vectors = select_columns(
            customers, "customer_id", levels=features.level_places, **scaled_exprs
        )
        return select_columns(
            vectors.selectExpr(
                "*", f"explode_outer({features.stored_places}) AS place"
            ),
            "customer_id",
            feature=f"{typed_literal(features.names, 'array<string>')}[place]",
            feature_group=f"{typed_literal([*map(features.group_of, features.names)], 'array<string>')}[place]",
            **{
                name: f"coalesce(get({name}, place), {literal(self.layout.level_value)})"
                for name in scaled_exprs
            },
        )


def _fit_scaling(
    group: str, distribution: Distribution | None, clip_bounds: Sequence[QuantileBound]
) -> Scaling:
    """Fit imputation, clipping and standardisation parameters. Flags have no distribution and are only weighted."""
    weight = math.sqrt(GROUP_WEIGHTS[group])
    if distribution is None:
        return Scaling(weight)
    low, high = (
        map(distribution.at, clip_bounds) if clip_bounds else (-math.inf, math.inf)
    )
    mean, stddev = distribution.moments(low, high)
    is_constant = stddev <= _EPSILON * abs(mean)
    return Scaling(
        0.0 if is_constant else weight / stddev,
        mean,
        distribution.at(MEDIAN),
        low,
        high,
    )
