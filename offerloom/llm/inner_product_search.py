"""Exact top-k inner product search, scanning candidates in descending norm order.

Candidates are split into bands by norm, and the bands are searched in a few batches of increasing size. After each
batch, a query's k-th result becomes its threshold. A query scans only bands whose maximum norm could reach that
threshold, and tasks emit only results that beat it. Within a band, query blocks are paired with candidate blocks in
tiles of bounded size, where partial inner products in the basis of the candidates' singular vectors prune most pairs
(``norm_scan.py``).
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row

from offerloom.functions.arithmetic import indicator, total
from offerloom.functions.sql import (
    with_columns,
    literal,
    named,
    create_empty_df,
    select_columns,
    inline_rows,
    map_value,
)
from offerloom.llm.frames import Workspace
from offerloom.llm.integer_vectors import Grid, as_matrix
from offerloom.llm.norm_scan import NO_THRESHOLD, Vectors, find_top_k_in_tile
from offerloom.runtime import store_with_row_count, materialize, row_count

RESULT_COLUMNS = {
    "query_id": "bigint",
    "rank": "int",
    "vec_id": "bigint",
    "score": "bigint",
}
# Target number of values (vectors times dimensions) on each side of a tile.
VALUES_PER_BLOCK = 2**21
MOST_BANDS, FEWEST_PER_BAND = 64, 2_048
BATCH_GROWTH_FACTOR = 8
MAX_TASKS = 100_000


@dataclass(frozen=True)
class SearchConfig:
    """Settings for finding the top ``count`` results over vectors quantized as ``floor(scale * x)``.

    ``skip_own`` excludes candidates with the same id as the query. Partial inner products use the top singular vectors
    that account for a ``head_energy`` fraction of the candidates' squared norms. ``head_energy`` affects performance
    only, never the results.
    """

    count: int = 20
    scale: int = 64
    skip_own: bool = True
    head_energy: float = 0.9

    def __post_init__(self):
        if self.count < 1 or self.scale < 1 or not 0 <= self.head_energy <= 1:
            raise ValueError(
                "count and scale must be positive, and head_energy must lie between 0 and 1"
            )


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for up to k top candidates per query.

    Both inputs need an integer ``vec_id`` and an ``embedding``. Ties are broken by the smaller id. Rows with a null id
    or an embedding that is invalid for the candidates' :class:`Grid` are ignored. If either input is empty, so is the
    result. Duplicate candidates are preserved; queries are deduplicated by id, keeping the maximum embedding.
    """
    grid = Grid.of(candidates, config.scale)
    queries, candidates = (
        grid.usable(select_columns(df, "embedding", vec_id="bigint(vec_id)")).filter(
            "vec_id IS NOT NULL"
        )
        for df in (queries, candidates)
    )
    top_k = create_empty_df(candidates.sparkSession, RESULT_COLUMNS)
    with Workspace(candidates.sparkSession, "search") as workspace:
        pool = store_with_row_count(workspace.save, _quantize_vectors(candidates, grid))
        query_vectors = store_with_row_count(
            workspace.save,
            _quantize_vectors(
                queries.groupBy("vec_id").agg(*named(embedding="max(embedding)")), grid
            ),
        )
        if not row_count(pool) or not row_count(query_vectors):
            return top_k

        tiled_search = _TiledSearch(
            config,
            _compute_top_singular_vectors(candidates, grid, config.head_energy),
            row_count(query_vectors),
        )
        pool = _with_norm_bands(pool)
        bands = sorted(
            pool.groupBy("band")
            .agg(*named(size="count(*)", longest="max(length)"))
            .collect()
        )
        for band_batch in _iter_band_batches(bands):
            queries_with_thresholds = _with_score_thresholds(
                query_vectors, top_k, config.count
            )
            min_norm = queries_with_thresholds.selectExpr("min(needed_length)").first()[
                0
            ]
            if min_norm > band_batch[0].longest:
                break
            hits = tiled_search.hits(
                queries_with_thresholds,
                pool.filter(f"length >= {literal(min_norm)}"),
                band_batch,
            )
            rank = (
                "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)"
            )
            ranked = with_columns(hits.unionByName(top_k.drop("rank")), rank=rank)
            top_k = workspace.save(
                ranked.filter(f"rank <= {config.count}").select(*RESULT_COLUMNS)
            )
        return materialize(top_k)


def _quantize_vectors(valid_df: DataFrame, grid: Grid) -> DataFrame:
    """Return ``vec_id``, the quantized vector (``point``), its norm (``length``) and a salt (``lot``).

    The salt distributes rows across blocks, even when they are identical.
    """

    def quantize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = grid.points(batch["embedding"])
            list_offsets = np.arange(len(batch) + 1, dtype=np.int32) * grid.width
            list_array = pa.ListArray.from_arrays(
                list_offsets, points.ravel().astype(np.int32)
            )
            yield pa.record_batch(
                {
                    "vec_id": batch["vec_id"],
                    "point": list_array,
                    "length": np.linalg.norm(points, axis=1),
                }
            )

    quantized_df = valid_df.mapInArrow(
        quantize_batches, "vec_id bigint, point array<int>, length double"
    )
    return with_columns(quantized_df, lot="xxhash64(monotonically_increasing_id())")


def _compute_top_singular_vectors(
    valid_df: DataFrame, grid: Grid, energy_fraction: float
) -> np.ndarray:
    """Return the top right singular vectors of the quantized embeddings as columns, using their Gram matrix."""
    eigenvalues, eigenvectors = np.linalg.eigh(
        grid.total(valid_df, lambda points: points.T.astype(np.float64) @ points)
    )
    preceding_energy = np.cumsum(eigenvalues[::-1]) - eigenvalues[::-1]
    return eigenvectors[:, ::-1][
        :, preceding_energy < energy_fraction * eigenvalues.sum()
    ]


def _with_norm_bands(pool: DataFrame) -> DataFrame:
    """Add ``band``, where 0 holds the largest norms. Bands are roughly equal in size, but equal norms share a band."""
    num_bands = min(MOST_BANDS, row_count(pool) // FEWEST_PER_BAND)
    probabilities = [band / num_bands for band in range(1, num_bands)]
    edges = (
        sorted(set(pool.approxQuantile("length", probabilities, 0.1 / MOST_BANDS)))
        if probabilities
        else []
    )
    return with_columns(
        pool, band=total(indicator(f"length <= {literal(edge)}") for edge in edges)
    )


def _iter_band_batches(bands: list[Row]) -> Iterator[list[Row]]:
    start, stop = 0, 1
    while start < len(bands):
        yield bands[start:stop]
        start, stop = stop, stop * BATCH_GROWTH_FACTOR


def _with_score_thresholds(
    queries: DataFrame, top_k: DataFrame, count: int
) -> DataFrame:
    """Add each query's current k-th result and the minimum candidate norm (``needed_length``) that could match it."""
    kth_results = select_columns(
        top_k.filter(f"rank = {count}"),
        vec_id="query_id",
        bar_score="score",
        bar_id="vec_id",
    )
    return with_columns(
        queries.join(kth_results.hint("merge"), "vec_id", "left"),
        needed_length="if(bar_score > 0, bar_score / length * (1 - 1e-9), 0D)",
        bar_score=f"coalesce(bar_score, {NO_THRESHOLD}L)",
        bar_id="coalesce(bar_id, 0L)",
    )


@dataclass(frozen=True)
class _TiledSearch:
    search: SearchConfig
    directions: np.ndarray
    query_count: int

    def hits(self, queries: DataFrame, pool: DataFrame, bands: list[Row]) -> DataFrame:
        """Search the given bands and return each tile's top results that beat the query thresholds."""
        block_size = max(1, VALUES_PER_BLOCK // len(self.directions))
        num_tile_rows = math.ceil(self.query_count / block_size)
        columns_by_band = {
            band.band: math.ceil(band.size / block_size) for band in bands
        }
        bands_expr = inline_rows(
            {
                "band": str(band.band),
                "longest": literal(band.longest),
                "columns": str(columns_by_band[band.band]),
            }
            for band in bands
        )
        query_blocks = select_columns(
            queries.selectExpr("*", bands_expr).filter("longest >= needed_length"),
            *("vec_id", "point", "bar_score", "bar_id", "band"),
            tile_row=f"pmod(lot, {num_tile_rows})",
            tile_column="explode(sequence(0L, columns - 1))",
        )
        candidate_blocks = select_columns(
            pool.filter(f"band BETWEEN {bands[0].band} AND {bands[-1].band}"),
            *("vec_id", "point", "band"),
            tile_row=f"explode(sequence(0L, {num_tile_rows - 1}))",
            tile_column=f"pmod(lot, {map_value('band', columns_by_band)})",
        )
        # Tiles are small but compute-heavy, so their partitions must not be coalesced by size.
        num_partitions = min(MAX_TASKS, num_tile_rows * sum(columns_by_band.values()))
        tile_keys = ("band", "tile_row", "tile_column")
        query_blocks, candidate_blocks = (
            df.repartition(num_partitions, *tile_keys).groupBy(*tile_keys)
            for df in (query_blocks, candidate_blocks)
        )
        search_tile = _make_tile_searcher(self.search, self.directions)
        return query_blocks.cogroup(candidate_blocks).applyInArrow(
            search_tile, "query_id bigint, vec_id bigint, score bigint"
        )


def _make_tile_searcher(
    config: SearchConfig, singular_vectors: np.ndarray
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search_tile(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        queries, candidates = (
            Vectors.of(
                block["vec_id"].to_numpy(),
                as_matrix(block["point"], len(singular_vectors)),
                singular_vectors,
            )
            for block in (query_block, candidate_block)
        )
        thresholds = np.column_stack([query_block["bar_score"], query_block["bar_id"]])
        hits, _ = find_top_k_in_tile(
            queries, thresholds, candidates, config.count, config.skip_own
        )
        return pa.table(
            {
                "query_id": queries.ids[hits.query],
                "vec_id": hits.vec_id,
                "score": hits.score,
            }
        )

    return search_tile
