"""Assign the columns of a customer table to weighted feature groups by data type and name."""

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StringType

from offerloom.catalog import FLAG_COLUMNS
from offerloom.functions.cleaning import MISSING
from offerloom.functions.sql import with_columns, literal, named, quoted, inline_rows
from offerloom.operators.ordering import window_clause
from offerloom.operators.reshape import melt
from offerloom.presets import GROUP_WEIGHTS

HOLDINGS, NUMERIC, CATEGORICAL, DIGITAL, TRANSACTION = GROUP_WEIGHTS

# Identifiers, labels and columns derived from the features.
_DERIVED_COLUMNS = ("holdings", "numbers", "levels", "squared_distance", "searches")
NON_FEATURE_COLUMNS = (
    "customer_id",
    "month_period",
    "dataset",
    "cluster_id",
    "macro_cluster",
    *_DERIVED_COLUMNS,
)


def get_column_groups(customers: DataFrame) -> dict[str, str]:
    """Map each numeric or string feature column to its feature group."""
    groups = {}
    for field in customers.schema:
        if field.name in FLAG_COLUMNS.values():
            groups[field.name] = HOLDINGS
        elif field.name in NON_FEATURE_COLUMNS:
            continue
        elif isinstance(field.dataType, StringType):
            groups[field.name] = CATEGORICAL
        elif isinstance(field.dataType, NumericType):
            prefix = "".join(field.name.partition("_")[:2])
            groups[field.name] = {"digital_": DIGITAL, "txn_": TRANSACTION}.get(
                prefix, NUMERIC
            )
    return groups


def numeric_columns(customers: DataFrame) -> list[str]:
    return [
        name
        for name, group in get_column_groups(customers).items()
        if group not in (HOLDINGS, CATEGORICAL)
    ]


def text_columns(customers: DataFrame) -> list[str]:
    return [
        name
        for name, group in get_column_groups(customers).items()
        if group == CATEGORICAL
    ]


def _distinct_values(customers: DataFrame) -> DataFrame:
    column_exprs = {name: quoted(name) for name in text_columns(customers)}
    return melt(customers, [], column_exprs).distinct()


def get_usable_levels(customers: DataFrame, max_levels: int) -> dict[str, list[str]]:
    """Return the sorted levels of each categorical column with 2 to ``max_levels`` distinct non-null values.

    Nulls map to the level 'Missing'.
    """
    # Collect at most max_levels + 2 values per column: one extra for null and one to detect exceeding the limit.
    ranked = with_columns(
        _distinct_values(customers),
        place=f"row_number() {window_clause(['feature'], 'value')}",
    )
    values_by_column: dict[str, set] = {name: set() for name in text_columns(customers)}
    for row in ranked.filter(f"place <= {max_levels + 2}").collect():
        values_by_column[row.feature].add(row.value)
    return {
        name: sorted({MISSING if value is None else value for value in values})
        for name, values in values_by_column.items()
        if 2 <= len(values - {None}) <= max_levels
    }


def build_selection_report(customers: DataFrame, max_levels: int) -> DataFrame:
    """Report each column's feature group, whether it is selected, and how many features it produces."""
    column_metrics = {}
    for index, name in enumerate(text_columns(customers)):
        filter_clause = f"FILTER (WHERE feature = {literal(name)})"
        non_missing_count = f"count_if(value != '{MISSING}') {filter_clause}"
        column_metrics[name] = {
            f"levels_{index}": f"count(value) {filter_clause}",
            f"features_{index}": f"least(count(*) {filter_clause}, {non_missing_count} + 1)",
        }

    def build_row(name: str, group: str) -> dict[str, str]:
        level_count, feature_count = column_metrics.get(name, ("bigint(NULL)", "1"))
        is_selected = f"coalesce({level_count} BETWEEN 2 AND {max_levels}, true)"
        return {
            "column_name": literal(name),
            "feature_group": literal(group),
            "group_weight": literal(GROUP_WEIGHTS[group]),
            "distinct_levels": level_count,
            "is_selected": is_selected,
            "feature_count": f"int(if({is_selected}, {feature_count}, 0))",
        }

    aggregates = {
        alias: expr
        for metrics in column_metrics.values()
        for alias, expr in metrics.items()
    }
    counts = _distinct_values(customers).agg(*named(aggregates, all_levels="count(*)"))
    return counts.selectExpr(
        inline_rows(build_row(*entry) for entry in get_column_groups(customers).items())
    )
