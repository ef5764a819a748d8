"""A mergeable table summary that provides category levels, exact quantiles and moments after clipping.

A numeric column is summarised as histogram bins (``spans``): disjoint value ranges, each with a count, mean and variance.
The first pass aggregates all columns into coarse bins. Later passes refine only the bins that contain a requested
quantile or clipping bound, and collect the levels of low-cardinality string columns. This takes two passes for thousands
of rows and three for a billion, and the data collected to the driver is bounded by the number of columns.
"""

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from offerloom.functions.arithmetic import magnitude_bucket
from offerloom.functions.cleaning import MISSING, finite_or_null
from offerloom.functions.sql import (
    array_expr,
    typed_literal,
    named,
    select_columns,
    quoted,
)

BUCKETS_PER_UNIT = 64
# A range of bins with at most this many values is grouped by exact value; a larger one is split into this many bins.
MOST_PARTS = 8_192

_MEASURES = dict(
    low="min(value)",
    high="max(value)",
    size="count(*)",
    mean="avg(value)",
    variance="var_pop(value)",
)


class QuantileBound(NamedTuple):
    """The quantile at probability ``share``, extended by ``multiple`` times its distance from the opposite quantile."""

    share: float
    multiple: float = 0.0

    @property
    def shares(self) -> tuple[float, float]:
        return self.share, 1 - self.share if self.multiple else self.share


MEDIAN = QuantileBound(0.5)


class Distribution:
    """One column's bins in ascending order. ``missing`` values are imputed with the median, or 0 if there is none."""

    def __init__(self, spans: np.ndarray, missing_count: int):
        self.spans = spans[np.argsort(spans[:, 0])]
        self.missing = missing_count
        self.low, self.high, self.size, self.mean, self.variance = self.spans.T
        self._holders = cache(self._find_holders)

    def at(self, bound: QuantileBound) -> float:
        """Return the exact value of the median, minimum, maximum, or a bound that the summary was built for."""
        return self._limits(bound)[bound.share == 1] if len(self.spans) else 0.0

    def moments(self, low: float, high: float) -> tuple[float, float]:
        """Return the mean and population standard deviation after imputation and clipping to two of the bounds."""
        counts = np.append(self.size, self.missing)
        means = np.append(self.mean.clip(self.low, self.high), self.at(MEDIAN)).clip(
            low, high
        )
        within_sum_sq = self.size @ np.where(
            (self.low >= low) & (self.high <= high), self.variance, 0
        )
        mean = counts @ means / max(counts.sum(), 1)
        return float(mean), math.sqrt(
            (within_sum_sq + counts @ (means - mean) ** 2) / max(counts.sum(), 1)
        )

    def unsettled(
        self, bounds: Sequence[QuantileBound]
    ) -> list[tuple[float, float, float]]:
        """Return the minimum, maximum and count of each range of bins that needs further refinement.

        A bin that contains a target rank forms its own range, so it shrinks in every pass.
        """
        if not len(self.spans):
            return []
        rank_bins = {
            index
            for bound in bounds
            for share in bound.shares
            for index in self._holders(share)[0]
        }
        limits = map(self._limits, bounds)
        overlapping_bins = {
            index
            for low, high in limits
            for index in np.flatnonzero((self.high >= low) & (self.low <= high))
        }
        runs: list[list[int]] = []
        for index in sorted(rank_bins | overlapping_bins):
            if (
                runs
                and runs[-1][-1] == index - 1
                and not {index - 1, index} & rank_bins
            ):
                runs[-1].append(index)
            else:
                runs.append([index])
        coarse_runs = (run for run in runs if (self.low[run] < self.high[run]).any())
        return [
            (self.low[run[0]], self.high[run[-1]], self.size[run].sum())
            for run in coarse_runs
        ]

    def divided(self, ranges: list[tuple], parts: np.ndarray) -> "Distribution":
        keep_mask = np.ones(len(self.spans), bool)
        for low, high, _ in ranges:
            keep_mask &= (self.high < low) | (self.low > high)
        return Distribution(np.vstack([self.spans[keep_mask], parts]), self.missing)

    def _find_holders(self, share: float) -> tuple[np.ndarray, float]:
        """Return the bin indices of the two values that bracket a quantile, and the interpolation fraction."""
        count = int(self.size.sum())
        position = Fraction(f"{share:.15f}") * (count + self.missing - 1)
        # Imputed values lie halfway between the two middle values and shift all later ranks.
        position = (
            sum(
                max(min(position, mid), position - self.missing)
                for mid in ((count - 1) // 2, count // 2)
            )
            / 2
        )
        ranks = math.floor(position), math.ceil(position)
        return np.searchsorted(self.size.cumsum(), ranks, "right"), float(
            position - ranks[0]
        )

    def _limits(self, bound: QuantileBound) -> tuple[float, float]:
        """Return the interval known to contain the exact value of ``bound``."""

        def interpolate_quantile(share: float, edges: np.ndarray) -> float:
            (lower_bin, upper_bin), fraction = self._holders(share)
            return float(
                edges[lower_bin] + fraction * (edges[upper_bin] - edges[lower_bin])
            )

        def evaluate_bound(edges: np.ndarray, opposite_edges: np.ndarray) -> float:
            quantile, opposite_quantile = map(
                interpolate_quantile, bound.shares, (edges, opposite_edges)
            )
            return quantile + bound.multiple * (quantile - opposite_quantile)

        return evaluate_bound(self.low, self.high), evaluate_bound(self.high, self.low)


@dataclass(frozen=True)
class Summary:
    """Distributions of numeric columns and row counts per level of usable string columns; null counts as 'Missing'."""

    distributions: dict[str, Distribution]
    level_sizes: dict[str, Counter]

    @classmethod
    def of(
        cls,
        table: DataFrame,
        numbers: Sequence[str],
        texts: Sequence[str],
        bounds: Sequence[QuantileBound],
        max_levels: int,
    ) -> "Summary":
        """Summarise a materialized table. A string column is usable if it has 2 to ``max_levels`` distinct values."""
        melted_df, bounds = _melt_columns(table, numbers, texts), [MEDIAN, *bounds]
        hash_bucket = f"pmod(xxhash64(level), {16 * (max_levels + 2)})"
        coarse = _ColumnHistograms(
            melted_df,
            part=f"if(is_text, {hash_bucket}, {magnitude_bucket('value', BUCKETS_PER_UNIT)})",
        )
        distributions = [
            Distribution(coarse.of(column), coarse.missing(column))
            for column in range(len(numbers))
        ]

        names = dict(enumerate(texts, len(numbers)))
        pending_columns = [
            column
            for column in names
            if np.count_nonzero(coarse.columns == column) <= max_levels + 1
        ]
        level_counts: dict[str, dict] = {}
        while (
            any(
                ranges := [
                    distribution.unsettled(bounds) for distribution in distributions
                ]
            )
            or pending_columns
        ):
            refined = _ColumnHistograms(
                _within(melted_df, ranges, pending_columns),
                start="start",
                part="part",
                level="level",
            )
            distributions = [
                distributions[column].divided(ranges[column], refined.of(column))
                for column in range(len(distributions))
            ]
            level_counts, pending_columns = (
                level_counts
                | {names[column]: refined.levels(column) for column in pending_columns},
                [],
            )
        usable = {
            name: counts
            for name, counts in level_counts.items()
            if 2 <= len(counts.keys() - {None}) <= max_levels
        }
        return cls(
            dict(zip(numbers, distributions)),
            {name: _with_missing_level(counts) for name, counts in usable.items()},
        )


def _with_missing_level(counts: dict) -> Counter:
    return Counter({MISSING: counts.pop(None, 0)}) + Counter(counts)


def _melt_columns(
    table: DataFrame, numbers: Sequence[str], texts: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per input row and ``column`` index (numeric columns first), with its ``value`` or ``level``."""
    arrays_df = select_columns(
        table,
        numbers=array_expr(
            [*(f"double({quoted(name)})" for name in numbers), "double(NULL)"]
        ),
        texts=array_expr([*map(quoted, texts), "string(NULL)"]),
    )
    column_indices = typed_literal(list(range(len(numbers) + len(texts))), "array<int>")
    return select_columns(
        arrays_df.selectExpr("*", f"explode({column_indices}) AS column"),
        "column",
        is_text=f"column >= {len(numbers)}",
        value=finite_or_null("get(numbers, column)"),
        level=f"get(texts, column - {len(numbers)})",
    )


def _within(
    cells: DataFrame, ranges: list[list[tuple]], text_columns: list[int]
) -> DataFrame:
    """Filter to values within each column's ranges and levels of the given string columns, adding the bin as ``part``."""
    range_structs = [
        [dict(zip(("start", "stop", "size"), bin_range)) for bin_range in column_ranges]
        for column_ranges in ranges
    ]
    range_structs += [
        [{}] * (column in text_columns)
        for column in range(len(range_structs), max(text_columns, default=0) + 1)
    ]
    ranges_expr = typed_literal(
        range_structs, "array<array<struct<start double, stop double, size double>>>"
    )
    filtered_df = cells.selectExpr("*", f"inline(get({ranges_expr}, column))").filter(
        "is_text OR value >= start AND value <= stop"
    )
    bin_expr = f"if(size <= {MOST_PARTS}, value, floor((value - start) / (stop - start) * {MOST_PARTS}))"
    return select_columns(
        filtered_df, "column", "value", "level", "start", part=bin_expr
    )


class _ColumnHistograms:
    """Per-column histograms from one aggregation pass, grouped by the given keys."""

    def __init__(self, cells: DataFrame, **keys: str):
        self._rows: pa.Table = (
            cells.groupBy(*named(column="column", **keys))
            .agg(*named(_MEASURES))
            .toArrow()
        )
        self._spans = np.column_stack(
            [self._rows[name].to_numpy() for name in _MEASURES]
        )
        self._is_null = np.isnan(self._spans[:, 0])
        self.columns = self._rows["column"].to_numpy()

    def of(self, column: int) -> np.ndarray:
        return self._spans[(self.columns == column) & ~self._is_null]

    def missing(self, column: int) -> int:
        return int(self._spans[(self.columns == column) & self._is_null, 2].sum())

    def levels(self, column: int) -> dict:
        return dict(
            zip(
                *self._rows.filter(self.columns == column)
                .select(["level", "size"])
                .to_pydict()
                .values()
            )
        )
