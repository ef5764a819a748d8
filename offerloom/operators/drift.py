"""Feature drift between a baseline month and later months."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from offerloom.functions.sql import (
    with_columns,
    literal,
    named,
    in_list,
    select_columns,
    quoted,
    inline_rows,
)
from offerloom.operators.ordering import with_running_totals, with_range_buckets
from offerloom.operators.quantiles import melt_numeric_features
from offerloom.operators.reshape import melt
from offerloom.runtime import materialize

NUM_BINS = 10
# Lower bound on a bin's share of a month's rows, which keeps the logarithm finite for empty bins.
MIN_BIN_SHARE = 0.0001


class DriftProfile:
    """Distributions of a table's numeric (``numbers``) and categorical (``texts``) columns by ``month_period``.

    ``month_row_counts`` maps each month of interest to its row count, baseline first. Value counts are computed once,
    with one column per month, and their running totals give the exact cumulative distributions.
    """

    def __init__(
        self,
        table: DataFrame,
        numbers: Sequence[str],
        texts: Sequence[str],
        month_row_counts: Mapping[str, int],
    ):
        self._sizes = month_row_counts
        self._columns = {
            month: f"rows_{index}" for index, month in enumerate(month_row_counts)
        }
        filtered = table.filter(in_list("month_period", month_row_counts))
        count_columns = self._columns.values()
        count_exprs = named(
            {
                name: f"count_if(month_period = {literal(month)})"
                for month, name in self._columns.items()
            }
        )
        value_counts = materialize(
            melt_numeric_features(filtered, numbers, ["month_period"])
            .groupBy("feature", "value")
            .agg(*count_exprs)
        )

        non_null = with_range_buckets(
            value_counts.filter("value IS NOT NULL"), ["feature", "value"]
        )
        cumulative = with_running_totals(
            non_null,
            ["feature"],
            "value",
            {f"{name}_so_far": name for name in count_columns},
        )
        # The totals have one row per feature, so they are small enough to broadcast.
        totals = non_null.groupBy("feature").agg(
            *named({f"{name}_known": f"sum({name})" for name in count_columns})
        )
        self._cumulative = materialize(cumulative.join(broadcast(totals), "feature"))

        # A value's bin is the number of edges below it, derived from the count of smaller baseline values.
        bin_index = f"least({NUM_BINS - 1}, {NUM_BINS} * (rows_0_so_far - rows_0) DIV greatest(rows_0_known, 1))"
        binned = select_columns(
            self._cumulative, "feature", *count_columns, bin=f"string({bin_index})"
        )
        binned = binned.union(
            select_columns(
                value_counts.filter("value IS NULL"),
                "feature",
                *count_columns,
                bin="string(NULL)",
            )
        )
        numeric_bins = binned.groupBy("feature", "bin").agg(
            *named({name: f"sum({name})" for name in count_columns})
        )
        levels = melt(
            filtered, ["month_period"], {name: quoted(name) for name in texts}
        )
        self._bins = materialize(
            numeric_bins.union(levels.groupBy("feature", "value").agg(*count_exprs))
        )

    def edges(self) -> DataFrame:
        """Return each numeric feature's baseline deciles: the smallest values whose CDF reaches 0.1, ..., 0.9."""
        edges = self._cumulative.selectExpr(
            "*", f"explode(sequence(1, {NUM_BINS - 1})) AS edge_no"
        )
        is_edge = f"edge_no * rows_0_known BETWEEN {NUM_BINS} * (rows_0_so_far - rows_0) + 1 AND {NUM_BINS} * rows_0_so_far"
        return select_columns(edges.filter(is_edge), "feature", "edge_no", edge="value")

    def bin_counts(self, month: str) -> DataFrame:
        """Return a month's row count per feature and ``bin`` (a category, a zero-based decile, or null for nulls)."""
        return select_columns(
            self._bins, "feature", "bin", row_count=self._columns[month]
        ).filter("row_count > 0")

    def report(self, psi_threshold: float) -> DataFrame:
        """Return each feature's population stability index and Kolmogorov-Smirnov distance per non-baseline month."""
        baseline_month = next(iter(self._sizes))
        shares = inline_rows(
            {"month_period": literal(month), "share": f"{name} / {self._sizes[month]}"}
            for month, name in self._columns.items()
        )
        bins = self._bins.selectExpr(
            "feature", "bin", f"rows_0 / {self._sizes[baseline_month]} AS base", shares
        )
        share, baseline_share = (
            f"greatest({name}, {literal(MIN_BIN_SHARE)})" for name in ("share", "base")
        )
        metrics = named(
            psi=f"sum(({share} - {baseline_share}) * ln({share} / {baseline_share}))",
            missing_share="sum(if(bin IS NULL, share, 0D))",
            baseline_missing_share="sum(if(bin IS NULL, base, 0D))",
        )
        psi_stats = bins.groupBy("month_period", "feature").agg(*metrics)

        cdf_expr = "try_divide({0}_so_far, {0}_known)".format
        cdf_diffs = inline_rows(
            {
                "month_period": literal(month),
                "gap": f"abs({cdf_expr(name)} - {cdf_expr('rows_0')})",
            }
            for month, name in self._columns.items()
        )
        distances = self._cumulative.selectExpr("feature", cdf_diffs).groupBy(
            "month_period", "feature"
        )
        joined = psi_stats.join(
            distances.agg(*named(ks_distance="max(gap)")),
            ["month_period", "feature"],
            "left",
        )
        return select_columns(
            with_columns(joined, baseline_month=literal(baseline_month)).filter(
                "month_period != baseline_month"
            ),
            *("month_period", "feature", "baseline_month", "psi", "ks_distance"),
            *("missing_share", "baseline_missing_share"),
            status=f"if(psi > {literal(float(psi_threshold))}, 'WARN', 'PASS')",
        )
