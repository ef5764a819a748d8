"""Exact k-nearest-neighbour search by cosine similarity, computed in tiles of bounded size.

Within a search group, queries and candidates are hashed into blocks. Each pair of blocks forms a tile, which one task
multiplies and reduces to the top k per query; customer pairs are never materialized as rows. Even a heavily skewed
group is therefore spread over as many tasks as it needs. A task holds only a tile's candidates and one batch of its
queries in memory (``tile_stream.py``).

Each query is compared with one candidate block first, then with the rest in waves of increasing size. The k-th best
cosine so far acts as a threshold: bounds prune most candidates below it (``boxes.py``, ``sketches.py``), and a tile
emits only those that reach it. Searching the whole customer base needs too many tiles to replicate rows to each one,
so it uses its own layout (``whole_base.py``).
"""

import math
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from offerloom.functions.sql import with_columns, named, select_columns, map_value
from offerloom.operators.lookup import SkewAwareLookup
from offerloom.operators.ordering import (
    compute_sample_cutoffs,
    is_sampled_expr,
    window_clause,
)
from offerloom.operators.tile_stream import TILE_ORDER, search_sorted_tiles
from offerloom.operators.vectors import FeatureSpace
from offerloom.operators.whole_base import search_whole_base
from offerloom.runtime import materialize
from offerloom.settings import Settings

# Expected number of queries and candidates in a full tile.
SEARCHERS_PER_TILE = 40_000
CANDIDATES_PER_TILE = 50_000
# Small datasets use smaller tiles to balance the load across tasks. The minimum is the query count at which shuffling
# the candidates to a task starts to cost as much as comparing them.
TILES_PER_TASK = 3
MIN_QUERIES_PER_TILE = 2_000
MAX_TASKS = 100_000
WAVE_GROWTH = 4

VECTOR_COLUMNS = ("customer_id", "holdings", "numbers", "levels")
SIMILARITY = "greatest(cosine, 0D)"

_UNIFORM_HASH_EXPR = f"(shiftrightunsigned(xxhash64(customer_id, 1), 32) / {2**32}D)"


def is_query_expr(customers: DataFrame) -> str:
    """Return a predicate for customers that need neighbours: the ``searches`` column if present, otherwise true."""
    return "searches" if "searches" in customers.columns else "true"


def build_group_size_lookup(members: DataFrame) -> SkewAwareLookup:
    """Build a lookup of ``searcher_count`` and ``candidate_count`` by search group."""
    count_exprs = named(
        searcher_count="count_if(searches)", candidate_count="count_if(is_candidate)"
    )
    sizes = members.groupBy("search_group").agg(*count_exprs)
    return SkewAwareLookup(sizes, ["search_group"], "searcher_count + candidate_count")


def search_within_groups(
    members: DataFrame, space: FeatureSpace, count: int, max_candidates: int
) -> DataFrame:
    """Find the ``count`` nearest candidates for each query within its ``search_group``.

    ``members`` must have the vector columns, the ``searches`` and ``is_candidate`` flags, and the group's
    ``searcher_count`` and ``candidate_count`` (at most ``max_candidates``). A customer may be a query in only one
    group. An optional ``position`` column, uniformly distributed from 0 to 1, controls block assignment.

    The result has ``customer_id``, ``neighbor_rank``, ``neighbor_id``, ``neighbor_holdings``, ``cosine`` and
    ``similarity``, which is the cosine clipped to a minimum of 0 after ranking. Ties are broken by the lower id.
    """
    if "position" not in members.columns:
        members = with_columns(members, position=_UNIFORM_HASH_EXPR)
    num_blocks = math.ceil(
        min(max_candidates, space.customer_count) / CANDIDATES_PER_TILE
    )
    edges = _search_tiles(members, space, count, range(1))
    blocks_searched = 1
    while blocks_searched < num_blocks:
        edges = materialize(edges)
        block_offsets = range(
            blocks_searched, min(num_blocks, blocks_searched * WAVE_GROWTH)
        )
        thresholds = select_columns(
            edges.filter(f"neighbor_rank = {count}"), "customer_id", floor="cosine"
        )
        with_thresholds = with_columns(
            members.join(thresholds.hint("merge"), "customer_id", "left"),
            floor="coalesce(floor, -2D)",
        )
        edges = _merge(
            edges.unionByName(
                _search_tiles(with_thresholds, space, count, block_offsets)
            ),
            count,
        )
        blocks_searched = block_offsets.stop
    return edges


def _merge(edges: DataFrame, count: int) -> DataFrame:
    rank_expr = f"row_number() {window_clause(['customer_id'], 'rint(cosine * 1e9) DESC, neighbor_id')}"
    return with_columns(edges, neighbor_rank=rank_expr).filter(
        f"neighbor_rank <= {count}"
    )


def edge_schema(members: DataFrame) -> str:
    dtypes = dict(members.dtypes)
    return (
        f"search_group {dtypes['search_group']}, customer_id {dtypes['customer_id']}, neighbor_rank int, "
        f"neighbor_id {dtypes['customer_id']}, neighbor_holdings int, cosine double"
    )


def _search_tiles(
    members: DataFrame, space: FeatureSpace, count: int, block_offsets: range
) -> DataFrame:
    """Return each query's top neighbours per tile, excluding cosines below the ``floor`` column if it is present."""
    search_fn = partial(search_sorted_tiles, layout=space.layout, count=count)
    tiles = _replicate_to_tiles(
        members, space.customer_count, block_offsets
    ).sortWithinPartitions(*TILE_ORDER, ascending=False)
    return with_columns(
        tiles.mapInArrow(search_fn, edge_schema(members)), similarity=SIMILARITY
    )


def _replicate_to_tiles(
    members: DataFrame, customer_count: int, block_offsets: range
) -> DataFrame:
    """Replicate each member to its tiles and assign the tiles to partitions round-robin.

    Each grid column is a candidate block. ``block_offsets`` selects the columns a query is compared with, relative to
    its own column.
    """
    num_full_tiles = customer_count // SEARCHERS_PER_TILE * len(block_offsets)
    num_cores = members.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(
        MAX_TASKS, num_cores * max(1, num_full_tiles // (num_cores * TILES_PER_TASK))
    )
    balanced_tile_size = math.ceil(
        customer_count * len(block_offsets) / (num_tasks * TILES_PER_TASK)
    )
    queries_per_tile = min(
        SEARCHERS_PER_TILE, max(MIN_QUERIES_PER_TILE, balanced_tile_size)
    )
    num_columns = f"greatest(1, ceil(candidate_count / {CANDIDATES_PER_TILE}))"
    blocks_to_search = (
        f"(least({num_columns}, {block_offsets.stop}) - {block_offsets.start})"
    )
    num_rows = f"greatest(1, ceil(searcher_count * {blocks_to_search} / {num_columns} / {queries_per_tile}))"
    grid_exprs = {
        "grid_rows": num_rows,
        "grid_columns": num_columns,
        "met": blocks_to_search,
    }
    coordinate_exprs = {
        "own_row": f"pmod(xxhash64(customer_id), {num_rows})",
        "own_column": f"floor(position * {num_columns}) % {num_columns}",
    }
    assigned = with_columns(members, grid_exprs | coordinate_exprs).filter("met > 0")
    step_to_tile = f"step -> own_row * grid_columns + (own_column + {block_offsets.start} + step) % grid_columns"
    query_tiles = (
        f"if(searches, transform(sequence(0, met - 1), {step_to_tile}), array())"
    )
    candidate_tiles = "if(is_candidate, sequence(own_column, grid_rows * grid_columns - 1, grid_columns), array())"
    in_block_range = (
        f"pmod(tile - own_column - {block_offsets.start}, grid_columns) < met"
    )
    replicated = select_columns(
        assigned.selectExpr(
            "*", f"explode(array_union({query_tiles}, {candidate_tiles})) AS tile"
        ),
        "search_group",
        "tile",
        *VECTOR_COLUMNS,
        *{"floor"} & set(members.columns),
        searches=f"searches AND tile DIV grid_columns = own_row AND {in_block_range}",
        is_candidate="is_candidate AND tile % grid_columns = own_column",
        task=f"int(pmod(hash(search_group) + tile, {num_tasks}))",
    )
    # Tiles are small but compute-heavy: hash partitioning would skew the load, and AQE would coalesce the partitions.
    return replicated.repartitionById(num_tasks, "task")


def find_exact_neighbors(
    vectors: DataFrame, space: FeatureSpace, count: int, searcher_count: int = 0
) -> DataFrame:
    """Find exact neighbours among all customers. If only some are queries, ``searcher_count`` can estimate how many.

    Each customer is shuffled a fixed number of times, but compute cost grows with the total number of pairs.
    """
    customer_count = space.customer_count
    size_exprs = {
        "searcher_count": f"{searcher_count or customer_count}L",
        "candidate_count": f"{customer_count}L",
    }
    role_exprs = {
        "searches": is_query_expr(vectors),
        "is_candidate": "true",
        "search_group": "0",
    }
    members = select_columns(vectors, *VECTOR_COLUMNS, **role_exprs, **size_exprs)
    if customer_count > CANDIDATES_PER_TILE:
        tile_shape = SEARCHERS_PER_TILE, CANDIDATES_PER_TILE
        edges = search_whole_base(
            members.select(*VECTOR_COLUMNS, "searches"), space, count, tile_shape
        )
        return edges.selectExpr("0 AS search_group", "*", f"{SIMILARITY} AS similarity")
    return search_within_groups(members, space, count, customer_count)


def with_reference_sample(
    customers: DataFrame,
    cluster: str,
    limit: int,
    seed: int,
    sizes: Mapping | None = None,
) -> DataFrame:
    """Flag a deterministic sample of exactly ``limit`` customers per cluster, or the whole cluster if it is smaller.

    Adds ``is_reference``, ``cluster_size``, ``reference_size`` and ``is_sampled``. Sampling is skipped when the
    cluster ``sizes`` are provided and none exceeds the limit.
    """
    if sizes and max(sizes.values()) <= limit:
        flagged = with_columns(
            customers,
            group_size=f"bigint({map_value(cluster, sizes)})",
            is_reference="true",
        )
    else:
        cutoffs = compute_sample_cutoffs(
            customers, cluster, f"least(group_size, {limit})", seed
        )
        with_cutoffs = SkewAwareLookup(cutoffs, [cluster], "group_size").attach(
            customers
        )
        flagged = with_columns(
            with_cutoffs,
            is_reference=f"group_size <= {limit} OR {is_sampled_expr(seed)}",
        )
    return select_columns(
        flagged,
        *customers.columns,
        "is_reference",
        cluster_size="group_size",
        reference_size=f"least(group_size, {limit})",
        is_sampled=f"group_size > {limit}",
    )


def find_neighbors_within_clusters(
    customers: DataFrame, cluster: str, space: FeatureSpace, settings: Settings
) -> DataFrame:
    """Find each customer's neighbours in their cluster's reference sample. Cost is linear in the customer count."""
    members = with_columns(
        customers,
        search_group=cluster,
        searches=is_query_expr(customers),
        is_candidate="is_reference",
        searcher_count="cluster_size",
        candidate_count="reference_size",
    )
    edges = search_within_groups(
        members, space, settings.neighbors, settings.reference_limit
    )
    return edges.withColumnRenamed("search_group", cluster)
