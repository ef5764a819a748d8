"""Exact nearest-neighbour search for a customer base that spans multiple blocks.

Customers are grouped into blocks by vector direction. Each query searches its own block first, and the similarity of
its k-th neighbour there becomes a threshold that few candidates in other blocks reach. Blocks are subdivided into
patches, and the gaps between patches prune most pairs without comparing them (``gaps.py``). Block and patch assignment
affects only performance, not results.

Each block is serialised once, as a single row. Tiles are the cross join of these rows, which tasks read in place, so
customers are not duplicated per tile. If every customer is a query, each pair of blocks is searched once, in both
directions. A query's results for a tile are emitted as one row of arrays.
"""

import math
import sys
from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from offerloom.functions.sql import typed_literal, with_columns, named, select_columns
from offerloom.operators.cells import fit_regions, nearest_regions, region_value_expr
from offerloom.operators.kernels import (
    Block,
    VectorLayout,
    Neighbors,
    search_above_thresholds,
    search_bidirectional,
    search_by_bisection,
    iter_neighbor_batches,
    assign_patches,
    positions_within_runs,
)
from offerloom.operators.vectors import FeatureSpace
from offerloom.runtime import materialize

# Pickle this module by value so the package doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Mean region size as a fraction of the block size. Regions vary in size, and this headroom avoids splitting most.
REGION_SHARE = 0.75
TASKS_PER_CORE = 2
MAX_PARTITIONS_PER_SIDE = 300
# A task reads two partitions and searches all tiles between them. Blocks share a partition if enough tasks remain.
BLOCKS_PER_PARTITION = 3
FEWEST_TASKS_PER_CORE = 24
# Bisection search keeps all of a block's neighbours in memory, so it is only used for small neighbour counts.
MAX_BISECTION_NEIGHBORS = 10
QUERIES_PER_MERGE = 1_000

_NEIGHBOR_LIST_COLUMNS = ("neighbor_id", "neighbor_holdings", "cosine")


def search_whole_base(
    members: DataFrame, space: FeatureSpace, count: int, tile: tuple[int, int]
) -> DataFrame:
    """Return the ranked ``count`` nearest neighbours of each query row. ``tile`` is (queries, candidates) per tile."""
    layout = space.layout
    members, queries_per_block, all_are_queries = _assign_home_blocks(
        members, space, tile[1]
    )
    use_bisection = all_are_queries and count <= MAX_BISECTION_NEIGHBORS

    def search_within_block(
        packed: pa.Scalar, shard_id: pa.Scalar
    ) -> Iterator[pa.RecordBatch]:
        rows = _deserialise_pack(packed)
        block = Block.of(rows, layout)
        all_indices = np.arange(len(rows))
        if use_bisection:
            yield _to_neighbor_lists(
                rows,
                search_by_bisection(
                    block, all_indices, count, rows["patch"].to_numpy()
                ),
            )
            return
        query_indices = np.flatnonzero(rows["searches"].to_numpy())[
            shard_id.as_py() :: num_shards
        ]
        for neighbors in iter_neighbor_batches(
            block, query_indices, all_indices, count
        ):
            yield _to_neighbor_lists(rows, neighbors)

    def search_across_blocks(
        packed_queries: pa.Scalar, packed: pa.Scalar
    ) -> Iterator[pa.RecordBatch]:
        queries = _deserialise_pack(packed_queries)
        candidates = _deserialise_pack(packed)
        query_indices = np.flatnonzero(
            queries["home"].to_numpy() != candidates["home"][0].as_py()
        )
        rows = pa.concat_tables(
            [
                queries.select(candidates.column_names).cast(candidates.schema),
                candidates,
            ]
        )
        candidate_indices = np.arange(len(queries), len(rows))
        thresholds = queries["floor"].to_numpy()
        block = Block.of(rows, layout)
        patches = rows["patch"].to_numpy()
        yield _to_neighbor_lists(
            rows,
            search_above_thresholds(
                block, query_indices, candidate_indices, count, thresholds, patches
            ),
        )

    def search_both_directions(
        packed: pa.Scalar, packed_other: pa.Scalar
    ) -> Iterator[pa.RecordBatch]:
        left_rows = _deserialise_pack(packed)
        right_rows = _deserialise_pack(packed_other)
        rows = pa.concat_tables([left_rows, right_rows])
        indices_per_side = np.split(np.arange(len(rows)), [len(left_rows)])
        thresholds, patches = (rows[name].to_numpy() for name in ("floor", "patch"))
        for neighbors in search_bidirectional(
            Block.of(rows, layout), *indices_per_side, count, thresholds, patches
        ):
            yield _to_neighbor_lists(rows, neighbors)

    spark = members.sparkSession
    key_type = dict(members.dtypes)["customer_id"]
    blocks = _serialise_packs(members, "home", len(queries_per_block), layout)
    num_cores = spark.sparkContext.defaultParallelism
    num_shards = (
        1
        if use_bisection
        else math.ceil(TASKS_PER_CORE * num_cores / len(queries_per_block))
    )
    shards = select_columns(
        spark.range(num_shards, numPartitions=num_shards), pack="id", share="id"
    )
    within_block_neighbors = materialize(
        _search_pack_pairs(blocks, shards, search_within_block, key_type)
    )

    kth_similarities = select_columns(
        within_block_neighbors, "customer_id", floor=f"try_element_at(cosine, {count})"
    ).hint("merge")
    queries_with_thresholds = with_columns(
        members.filter("searches").join(kth_similarities, "customer_id", "left"),
        floor="coalesce(floor, -2D)",
    )
    if all_are_queries:
        query_packs = _serialise_packs(
            queries_with_thresholds,
            "home",
            _choose_partition_count(len(queries_per_block), num_cores),
            layout,
        )
        cross_block_neighbors = _search_pack_pairs(
            query_packs,
            query_packs,
            search_both_directions,
            key_type,
            "one_pack < other_pack",
        )
    else:
        pack_ids = _bin_pack_blocks(queries_per_block, tile[0])
        query_packs = _serialise_packs(
            queries_with_thresholds,
            f"{typed_literal(pack_ids, 'array<int>')}[home]",
            pack_ids[-1] + 1,
            layout,
        )
        cross_block_neighbors = _search_pack_pairs(
            query_packs, blocks, search_across_blocks, key_type
        )
    neighbor_lists = within_block_neighbors.unionByName(cross_block_neighbors)
    return _merge_neighbor_lists(
        neighbor_lists,
        count,
        1 + int(sum(queries_per_block)) // QUERIES_PER_MERGE,
        key_type,
    )


def _assign_home_blocks(
    members: DataFrame, space: FeatureSpace, block_size: int
) -> tuple[DataFrame, list[float], bool]:
    """Return ``members`` with a ``home`` block ID, the expected queries per block, and whether all rows are queries."""
    regions = fit_regions(
        members, space.layout, space.customer_count, REGION_SHARE * block_size
    )
    assigned = materialize(
        members.withColumn("region", nearest_regions(regions, space.layout, 1)[0])
    )
    region_counts = sorted(
        assigned.groupBy("region")
        .agg(*named(size="count(*)", searchers="count_if(searches)"))
        .collect()
    )
    block_counts = {
        row.region: math.ceil(row.size / block_size) for row in region_counts
    }
    block_offsets = dict(
        zip(block_counts, accumulate(block_counts.values(), initial=0))
    )
    block_id_expr = f"int({region_value_expr(block_offsets)} + pmod(xxhash64(customer_id), {region_value_expr(block_counts)}))"
    queries_per_block = [
        row.searchers / block_counts[row.region]
        for row in region_counts
        for _ in range(block_counts[row.region])
    ]
    return (
        with_columns(assigned, home=block_id_expr).drop("region"),
        queries_per_block or [0],
        all(row.size == row.searchers for row in region_counts),
    )


def _bin_pack_blocks(sizes: list[float], most: int) -> list[int]:
    """Return a pack ID for each block, combining consecutive blocks while their total query count fits in ``most``."""
    pack_ids, pack_id, pack_size = [], 0, 0.0
    for size in sizes:
        if pack_size and pack_size + size > most:
            pack_id, pack_size = pack_id + 1, 0.0
        pack_ids.append(pack_id)
        pack_size += size
    return pack_ids


def _choose_partition_count(blocks: int, num_cores: int) -> int:
    """Choose the bidirectional search's partition count. With one per block, half the tasks would discard their input."""
    return min(
        blocks,
        math.ceil(
            max(
                blocks / BLOCKS_PER_PARTITION,
                math.sqrt(FEWEST_TASKS_PER_CORE * num_cores),
            )
        ),
    )


def _serialise_packs(
    members: DataFrame, pack: str, partitions: int, layout: VectorLayout
) -> DataFrame:
    """Materialize one row per ``pack`` holding its members as Arrow IPC, sorted by ID and with a ``patch`` column."""

    def serialize(rows: pa.Table) -> pa.Table:
        pack_id = rows["pack"][:1]
        sink = pa.BufferOutputStream()
        rows = rows.drop_columns("pack").sort_by("customer_id")
        rows = rows.append_column(
            "patch", pa.array(assign_patches(Block.of(rows, layout)), pa.int32())
        )
        with pa.ipc.new_stream(sink, rows.schema) as writer:
            writer.write_table(rows)
        return pa.table({"pack": pack_id, "packed": [sink.getvalue().to_pybytes()]})

    partitioned = with_columns(members, pack=pack).repartitionById(
        min(partitions, MAX_PARTITIONS_PER_SIDE), "pack"
    )
    return materialize(
        partitioned.groupBy("pack").applyInArrow(serialize, "pack int, packed binary")
    )


def _deserialise_pack(packed: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(packed.as_buffer()).read_all()


def _search_pack_pairs(
    left: DataFrame,
    right: DataFrame,
    search_fn: Callable,
    key: str,
    wanted: str = "true",
) -> DataFrame:
    """Cross join two (pack, value) tables, filter by the ``wanted`` predicate and run ``search_fn`` on each value pair."""

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in zip(*batch.columns):
                yield from search_fn(*pair)

    tiles = left.toDF("one_pack", "one").crossJoin(
        right.toDF("other_pack", "other").hint("shuffle_replicate_nl")
    )
    schema = f"customer_id {key}, neighbor_id array<{key}>, neighbor_holdings array<int>, cosine array<double>"
    return tiles.filter(wanted).select("one", "other").mapInArrow(search_tiles, schema)


def _to_neighbor_lists(rows: pa.Table, neighbors: Neighbors) -> pa.RecordBatch:
    starts = np.flatnonzero(neighbors.rank == 1)
    offsets = np.append(starts, len(neighbors.rank)).astype(np.int32)
    ids, holdings = (
        rows[name].combine_chunks() for name in ("customer_id", "holdings")
    )
    flat_columns = (
        ids.take(neighbors.neighbor),
        holdings.take(neighbors.neighbor),
        pa.array(neighbors.cosine),
    )
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, values)
        for name, values in zip(_NEIGHBOR_LIST_COLUMNS, flat_columns)
    }
    return pa.RecordBatch.from_pydict(
        {"customer_id": ids.take(neighbors.searcher[starts]), **list_columns}
    )


def _merge_neighbor_lists(
    neighbor_lists: DataFrame, count: int, num_buckets: int, key: str
) -> DataFrame:
    """Merge each query's neighbour lists and return its top ``count`` neighbours, one per row."""

    def merge_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_edges = None
        for batch in batches:
            query_ids = batch["customer_id"].take(
                pc.list_parent_indices(batch["cosine"])
            )
            edges = pa.table(
                {
                    "customer_id": query_ids,
                    **{name: batch[name].flatten() for name in _NEIGHBOR_LIST_COLUMNS},
                }
            )
            top_edges = _rank_edges(
                (
                    pa.concat_tables([top_edges.drop_columns("neighbor_rank"), edges])
                    if top_edges
                    else edges
                ),
                count,
            )
        yield from top_edges.to_batches()

    schema = f"customer_id {key}, neighbor_rank int, neighbor_id {key}, neighbor_holdings int, cosine double"
    return (
        with_columns(neighbor_lists, lot=f"pmod(xxhash64(customer_id), {num_buckets})")
        .groupBy("lot")
        .applyInArrow(merge_bucket, schema)
    )


def _rank_edges(edges: pa.Table, count: int) -> pa.Table:
    """Keep each customer's top ``count`` edges by cosine rounded to nine decimals, breaking ties by lowest neighbour ID."""
    query_codes = (
        edges["customer_id"]
        .combine_chunks()
        .dictionary_encode("encode")
        .indices.to_numpy()
        .astype(np.int64)
    )
    distance_keys = (query_codes << 32) - np.rint(
        edges["cosine"].to_numpy() * 1e9
    ).astype(np.int64)
    sort_keys = pa.table(
        {"distance": distance_keys, "id": edges["neighbor_id"].combine_chunks()}
    )
    order = pc.sort_indices(
        sort_keys, [(name, "ascending") for name in sort_keys.column_names]
    ).to_numpy()
    ranks = positions_within_runs(query_codes[order]).astype(np.int32) + 1
    return edges.take(order[ranks <= count]).add_column(
        1, "neighbor_rank", pa.array(ranks[ranks <= count])
    )
