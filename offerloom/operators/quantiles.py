"""Exact, interpolated quantiles for groups of any size.

Spark's ``percentile`` holds all of a group's distinct values in one task's memory. For large tables, this module
instead builds a histogram of order-preserving buckets, which map-side aggregation reduces to a few thousand rows per
group. The counts identify the bucket containing each target rank, and only those buckets are subdivided, until a
single value remains.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from offerloom.functions.arithmetic import magnitude_bucket
from offerloom.functions.cleaning import finite_or_null
from offerloom.functions.sql import (
    array_expr,
    with_columns,
    named,
    select_columns,
    quoted,
)
from offerloom.operators.lookup import SkewAwareLookup
from offerloom.operators.ordering import window_clause
from offerloom.operators.reshape import melt
from offerloom.runtime import materialize, row_count

# Maximum number of values sorted in one task. A range with more values is split into this many subranges.
SORT_LIMIT = 65_536

_SUMMARY_COLUMNS = (
    "value_count",
    "missing_count",
    "mean_value",
    "min_value",
    "max_value",
    "variance",
)


def melt_numeric_features(
    table: DataFrame, features: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns to long format, replacing NaN and infinities with null."""
    values = melt(
        table, id_cols, {name: f"double({quoted(name)})" for name in features}
    )
    return with_columns(values, value=finite_or_null("double(value)"))


def describe(
    table: DataFrame,
    features: Sequence[str],
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
    imputed: bool = False,
) -> DataFrame:
    """Return one row per ``by`` group and ``feature``, with a column for each named quantile.

    Also includes ``value_count``, ``missing_count``, ``mean_value``, ``min_value``, ``max_value`` and the population
    ``variance``. Quantiles ignore nulls or, if ``imputed`` is set, treat them as the median. They are null for groups
    with no values. ``table`` is scanned several times and should be materialized; its ``by`` columns must not be null.
    """
    groups = [*by, "feature"]
    values = melt_numeric_features(table, features, by)
    positions = _quantile_positions_expr(probabilities.values(), imputed)
    statistics = (
        _quantiles_by_sorting
        if row_count(table) <= SORT_LIMIT
        else _quantiles_by_refinement
    )(values, groups, positions)
    return select_columns(
        statistics,
        *groups,
        *_SUMMARY_COLUMNS,
        **{name: f"quantiles[{index}]" for index, name in enumerate(probabilities)},
    )


def _quantile_positions_expr(probabilities: Iterable[float], imputed: bool) -> str:
    """Build an expression for each quantile's 0-based position in a group's sorted non-null values; null if there are none."""
    imputed_count = "missing_count" if imputed else "0"
    decimal_probabilities = array_expr(
        f"{probability:.15f}BD" for probability in probabilities
    )
    positions = f"transform({decimal_probabilities}, share -> double(share * (value_count + {imputed_count} - 1)))"
    if imputed:
        # Imputation inserts copies of the median between the two middle values, shifting all later positions.
        median_indices = ("(value_count - 1) DIV 2", "value_count DIV 2")
        lower, upper = (
            f"greatest(least(p, {index}), p - missing_count)"
            for index in median_indices
        )
        positions = f"transform({positions}, p -> ({lower} + {upper}) / 2)"
    return f"if(value_count = 0, NULL, {positions})"


def _interpolation_expr(value_at: Callable[[str], str]) -> str:
    lower = value_at("floor(p)")
    upper = value_at("ceil(p)")
    return f"transform(positions, p -> {lower} + (p - floor(p)) * ({upper} - {lower}))"


def _quantiles_by_sorting(
    values: DataFrame, groups: list[str], positions: str
) -> DataFrame:
    summary_exprs = (
        "count(value)",
        "count_if(value IS NULL)",
        "avg(value)",
        "min(value)",
        "max(value)",
        "var_pop(value)",
    )
    agg_exprs = named(
        dict(zip(_SUMMARY_COLUMNS, summary_exprs)),
        ranked="sort_array(collect_list(value))",
    )
    aggregated = with_columns(
        values.groupBy(*groups).agg(*agg_exprs), positions=positions
    )
    return with_columns(
        aggregated, quantiles=_interpolation_expr(lambda rank: f"ranked[{rank}]")
    )


def _quantiles_by_refinement(
    values: DataFrame, groups: list[str], positions: str
) -> DataFrame:
    values = with_columns(values, bucket=magnitude_bucket("value"))
    bucket_exprs = {
        "size": "count(value)",
        "entries": "count(*)",
        "amount": "sum(value)",
        "scatter": "var_pop(value)",
    }
    buckets = values.groupBy(*groups, "bucket").agg(
        *named(bucket_exprs, low="min(value)", high="max(value)")
    )
    group_mean = f"try_divide(sum(amount) {window_clause(groups)}, sum(size) {window_clause(groups)})"
    buckets = with_columns(
        buckets,
        before=f"sum(size) {window_clause(groups, 'bucket')} - size",
        centre=group_mean,
    )
    variance = "try_divide(sum(size * (scatter + pow(try_divide(amount, size) - centre, 2))), sum(size))"
    summary_exprs = (
        "sum(size)",
        "sum(entries - size)",
        "max(centre)",
        "min(low)",
        "max(high)",
        variance,
    )
    histograms = buckets.groupBy(*groups).agg(
        *named(
            dict(zip(_SUMMARY_COLUMNS, summary_exprs)),
            spans="collect_list(struct(bucket, before, size, low, high))",
        )
    )
    # One row per target rank, with the range that contains it: `size` values from `low` to `high`.
    target_ranks = "array_union(transform(positions, p -> floor(p)), transform(positions, p -> ceil(p)))"
    containing_range = (
        "filter(spans, span -> rank >= span.before AND rank < span.before + span.size)"
    )
    ranks = (
        with_columns(histograms, positions=positions)
        .selectExpr("*", f"explode_outer({target_ranks}) AS rank")
        .selectExpr("* EXCEPT (spans)", f"inline_outer({containing_range})")
    )
    value_by_rank = "map_from_entries(collect_list(struct(rank, low)) FILTER (WHERE rank IS NOT NULL))"
    passthrough_exprs = {
        name: f"first({name})" for name in (*_SUMMARY_COLUMNS, "positions")
    }
    aggregated = (
        _resolve_rank_values(ranks, values, groups)
        .groupBy(*groups)
        .agg(*named(passthrough_exprs, ranked=value_by_rank))
    )
    return with_columns(
        aggregated, quantiles=_interpolation_expr(lambda rank: f"ranked[{rank}]")
    )


def _resolve_rank_values(
    ranks: DataFrame, values: DataFrame, groups: list[str]
) -> DataFrame:
    """Narrow each rank's range to one value. A bucket covers at most 2^43 doubles, so this takes at most three passes."""
    while True:
        ranks = materialize(ranks)
        unresolved = ranks.filter("low < high")
        max_range_size = unresolved.selectExpr("max(size)").first()[0]
        if max_range_size is None:
            return ranks
        ranks = ranks.filter("low <=> high").unionByName(
            _refine_ranges(unresolved, values, groups)
        )
        if max_range_size <= SORT_LIMIT:
            return ranks


def _refine_ranges(ranks: DataFrame, values: DataFrame, groups: list[str]) -> DataFrame:
    """Split the ranges in ``ranks`` into subranges and assign each rank to the subrange that contains it."""
    bucket_keys = [*groups, "bucket"]
    range_keys = [*groups, "low"]
    ranges = ranks.groupBy(*bucket_keys).agg(
        *named(spans="collect_set(struct(low, high, size))", weight="max(size)")
    )
    values_in_range = (
        SkewAwareLookup(ranges, bucket_keys, "weight")
        .attach(values.filter("value IS NOT NULL"))
        .selectExpr(*groups, "value", "inline(spans)")
        .filter("value BETWEEN low AND high")
    )
    subrange_expr = f"if(size <= {SORT_LIMIT}, value, floor((value - low) / (high - low) * {SORT_LIMIT}))"
    subranges = (
        with_columns(values_in_range, part=subrange_expr)
        .groupBy(*range_keys, "part")
        .agg(
            *named(part_size="count(*)", part_low="min(value)", part_high="max(value)")
        )
    )
    subranges = with_columns(
        subranges,
        part_start=f"sum(part_size) {window_clause(range_keys, 'part')} - part_size",
    )
    range_updates = {
        "before": "before + part_start",
        "size": "part_size",
        "low": "part_low",
        "high": "part_high",
    }
    refined = with_columns(ranks.join(subranges, range_keys), range_updates)
    return refined.filter("rank >= before AND rank < before + size").select(
        ranks.columns
    )
