"""A two-level index of customer vectors: regions of similar direction, each split into cells of bounded mean size.

The number of cells grows with the dataset, so their centroids are stored in a DataFrame. Each customer is compared
only with the centroids in its nearest few regions: by broadcast if the centroids fit the broadcast threshold, and by
shuffle otherwise. Centroids are fitted on a bounded sample, but every customer is assigned to cells.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, explode

from offerloom.functions.sql import typed_literal, with_columns, named, select_columns
from offerloom.operators.kernels import (
    Block,
    VectorLayout,
    find_top_centroids,
    find_top_centroid_labels,
    fit_spherical_kmeans,
)
from offerloom.operators.lookup import BROADCAST_BYTES
from offerloom.runtime import materialize, row_count

# Cell size scales with the square root of the customer count, capped where scoring a candidate against the cell's
# queries costs about as much as shuffling it.
CELL_SIZE_SQRT_FACTOR = 4
CELL_SIZE = 1_000
# These two bound the training sample size. MAX_CENTROIDS also limits the region centroids sent to every task.
MAX_CENTROIDS = 1_024
SAMPLES_PER_CENTROID = 200
VISITORS_PER_SLICE = 50_000


@dataclass(frozen=True)
class Cells:
    """Unit-length region centroids and a DataFrame of cell centroids (``region``, ``cell``, ``centre``)."""

    regions: np.ndarray
    centres: DataFrame
    layout: VectorLayout

    @classmethod
    def fit(
        cls,
        vectors: DataFrame,
        layout: VectorLayout,
        customer_count: int,
        seed: int = 0,
    ) -> "Cells":
        """Fit the index on a non-empty, materialized DataFrame, with about as many regions as cells per region."""
        cell_size = min(CELL_SIZE, CELL_SIZE_SQRT_FACTOR * math.sqrt(customer_count))
        regions = fit_regions(
            vectors, layout, customer_count, math.sqrt(customer_count * cell_size), seed
        )
        with_region = vectors.withColumn(
            "region", nearest_regions(regions, layout, 1)[0]
        )
        return cls(
            regions,
            materialize(
                _fit_centroids(
                    with_region, _sizes(with_region), cell_size, layout, seed
                )
            ),
            layout,
        )

    def place(self, vectors: DataFrame, visits: int, most: int) -> DataFrame:
        """Probe each customer's ``visits`` nearest regions and add up to ``most`` ``cells``, nearest first."""
        can_broadcast = (
            4 * self.layout.width * row_count(self.centres) <= BROADCAST_BYTES
        )
        return (self._place_by_broadcast if can_broadcast else self._place_by_shuffle)(
            vectors, visits, most
        )

    def _place_by_broadcast(
        self, vectors: DataFrame, visits: int, most: int
    ) -> DataFrame:
        layout = self.layout
        regions = self.regions
        centroid_table = self.centres.toArrow().sort_by("cell")
        region_ids, cell_ids = (
            centroid_table[name].to_numpy() for name in ("region", "cell")
        )
        centroids = np.stack(centroid_table["centre"].to_numpy())
        sentinel = np.iinfo(np.int64).max

        @arrow_udf("array<int>")
        def find_nearest_cells(numbers: pa.Array, levels: pa.Array) -> pa.Array:
            unit_vectors = Block(numbers, levels, layout).directions()
            probed_regions, _ = find_top_centroids(unit_vectors, regions, visits)
            top_cells = np.full((len(unit_vectors), min(most, len(cell_ids))), sentinel)
            for region in np.intersect1d(probed_regions, region_ids):
                indices = np.flatnonzero((probed_regions == region).any(axis=1))
                in_region = region_ids == region
                region_top_cells = find_top_centroid_labels(
                    unit_vectors[indices],
                    centroids[in_region],
                    cell_ids[in_region],
                    most,
                )
                top_cells[indices] = np.sort(
                    np.hstack([top_cells[indices], region_top_cells])
                )[:, : top_cells.shape[1]]
            is_valid = top_cells != sentinel
            offsets = np.append(0, is_valid.sum(axis=1).cumsum())
            return pa.ListArray.from_arrays(
                offsets, (top_cells[is_valid] % (1 << 32)).astype(np.int32)
            )

        return vectors.withColumn("cells", find_nearest_cells("numbers", "levels"))

    def _place_by_shuffle(
        self, vectors: DataFrame, visits: int, most: int
    ) -> DataFrame:
        layout = self.layout

        def rank_cells(probes: pa.Table, centroids: pa.Table) -> pa.Table:
            centroids = centroids.sort_by("cell")
            unit_vectors = Block.of(probes, layout).directions()
            top_cells = find_top_centroid_labels(
                unit_vectors,
                np.stack(centroids["centre"].to_numpy()),
                centroids["cell"].to_numpy(),
                most,
            )
            cell_lists = pa.ListArray.from_arrays(
                np.arange(len(top_cells) + 1) * top_cells.shape[1], top_cells.ravel()
            )
            return pa.table({"customer_id": probes["customer_id"], "near": cell_lists})

        region_col = explode(nearest_regions(self.regions, layout, visits)).alias(
            "region"
        )
        probes = vectors.select("customer_id", "numbers", "levels", region_col)
        salt_count_expr = region_value_expr(
            {
                key: math.ceil(size / VISITORS_PER_SLICE)
                for key, size in _sizes(probes).items()
            }
        )
        salted_dfs = (
            with_columns(
                probes, slice=f"pmod(xxhash64(customer_id), {salt_count_expr})"
            ),
            with_columns(
                self.centres.filter(f"{salt_count_expr} > 0"),
                slice=f"explode(sequence(0L, {salt_count_expr} - 1))",
            ),
        )
        probes, centroids = (df.groupBy("region", "slice") for df in salted_dfs)
        schema = (
            f"customer_id {dict(vectors.dtypes)['customer_id']}, near array<bigint>"
        )
        top_cells_expr = f"slice(sort_array(flatten(collect_list(near))), 1, {most})"
        agg_exprs = named(
            cells=f"transform({top_cells_expr}, entry -> int(entry % {1 << 32}))"
        )
        assignments = (
            probes.cogroup(centroids)
            .applyInArrow(rank_cells, schema)
            .groupBy("customer_id")
            .agg(*agg_exprs)
        )
        return vectors.join(assignments.hint("merge"), "customer_id")


def fit_regions(
    vectors: DataFrame,
    layout: VectorLayout,
    customer_count: int,
    size: float,
    seed: int = 0,
) -> np.ndarray:
    """Fit unit-length centroids for regions of about ``size`` customers, returning at least one."""
    centroids = _fit_centroids(
        with_columns(vectors, region="0"), {0: customer_count}, size, layout, seed
    )
    return np.array(
        [row.centre for row in sorted(centroids.collect())] or [[0] * layout.width],
        np.float32,
    )


def _sizes(members: DataFrame) -> dict[int, int]:
    return dict(members.groupBy("region").count().collect())


def region_value_expr(values: Mapping[int, int], region: str = "region") -> str:
    """Build a SQL expression that looks up a row's ``region`` in ``values``, giving null if it is missing."""
    lookup_array = [values.get(region) for region in range(max(values, default=0) + 1)]
    return f"get({typed_literal(lookup_array, 'array<bigint>')}, {region})"


def nearest_regions(regions: np.ndarray, layout: VectorLayout, count: int) -> Column:
    @arrow_udf("array<int>")
    def find_nearest_regions(numbers: pa.Array, levels: pa.Array) -> pa.Array:
        region_ids, _ = find_top_centroids(
            Block(numbers, levels, layout).directions(), regions, count
        )
        return pa.ListArray.from_arrays(
            np.arange(len(region_ids) + 1) * region_ids.shape[1], region_ids.ravel()
        )

    return find_nearest_regions("numbers", "levels")


def _fit_centroids(
    members: DataFrame,
    region_sizes: Mapping[int, int],
    size: float,
    layout: VectorLayout,
    seed: int,
) -> DataFrame:
    """Fit spherical k-means on a sample of each ``region``, targeting clusters of about ``size`` customers."""
    centroid_counts = {
        region: min(MAX_CENTROIDS, math.ceil(customer_count / size))
        for region, customer_count in region_sizes.items()
    }
    cell_offsets = {region: region * MAX_CENTROIDS for region in region_sizes}

    def fit_region(sample: pa.Table) -> pa.Table:
        region = sample["region"][0].as_py()
        centroids = fit_spherical_kmeans(
            Block.of(sample.sort_by("customer_id"), layout).directions(),
            centroid_counts[region],
            seed,
        )
        cell_ids = cell_offsets[region] + np.arange(len(centroids), dtype=np.int32)
        return pa.table(
            {
                "region": np.full_like(cell_ids, region),
                "cell": cell_ids,
                "centre": list(centroids),
            }
        )

    hash_bucket_expr = (
        f"pmod(xxhash64(customer_id, {seed}), {region_value_expr(region_sizes)})"
    )
    is_sampled = f"{hash_bucket_expr} < {region_value_expr(centroid_counts)} * {SAMPLES_PER_CENTROID}"
    sample = members.filter(is_sampled).select(
        "region", "customer_id", "numbers", "levels"
    )
    return sample.groupBy("region").applyInArrow(
        fit_region, "region int, cell int, centre array<float>"
    )
