"""Streaming nearest-neighbour search over the tiles in a partition.

Spark sorts the rows by tile, candidates first. Each task buffers the candidates of one tile and processes the remaining
query rows one batch at a time, so memory usage is independent of the number of query customers.
"""

import sys
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from offerloom.operators.kernels import (
    Block,
    VectorLayout,
    to_edge_batches,
    iter_neighbor_batches,
)

# Pickle this module by value so the package doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Input rows must be sorted by these columns in descending order.
TILE_ORDER = ("tile", "search_group", "is_candidate")


def search_sorted_tiles(
    batches: Iterable[pa.RecordBatch], layout: VectorLayout, count: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges from each query row (``searches`` is true) to its ``count`` nearest candidates in the same tile."""
    buffered_tile = candidates = None
    for (*tile, is_candidate), group_batches in groupby(
        _split_by_sort_key(batches), _sort_key
    ):
        if is_candidate:
            buffered_tile = tile
            candidates = pa.Table.from_batches(group_batches).sort_by("customer_id")
            yield from _iter_edge_batches(candidates, 0, layout, count)
        elif tile == buffered_tile:
            for batch in group_batches:
                rows = pa.Table.from_batches([*candidates.to_batches(), batch])
                yield from _iter_edge_batches(rows, len(candidates), layout, count)


def _sort_key(part: pa.RecordBatch) -> list:
    return [part[name][0].as_py() for name in TILE_ORDER]


def _split_by_sort_key(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each batch wherever the sort key changes."""
    for batch in batches:
        key_codes = [
            batch[name].dictionary_encode("encode").indices.to_numpy()
            for name in TILE_ORDER
        ]
        starts = np.flatnonzero(np.diff(key_codes, prepend=-1).any(axis=0))
        yield from (
            batch[start:stop] for start, stop in pairwise([*starts, len(batch)])
        )


def _iter_edge_batches(
    rows: pa.Table, query_offset: int, layout: VectorLayout, count: int
) -> Iterator[pa.RecordBatch]:
    query_indices, candidate_indices = (
        np.flatnonzero(rows[flag].to_numpy()) for flag in ("searches", "is_candidate")
    )
    query_indices = query_indices[query_indices >= query_offset]
    thresholds = rows["floor"].to_numpy() if "floor" in rows.column_names else None
    for neighbors in iter_neighbor_batches(
        Block.of(rows, layout), query_indices, candidate_indices, count, thresholds
    ):
        yield from to_edge_batches(rows, neighbors)
