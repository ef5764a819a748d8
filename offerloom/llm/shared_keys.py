"""Find the few hash keys shared by multiple nodes among a very large number of unique keys.

Grouping one row per key would cost more than computing the key. Instead, keys are shuffled as packed, sorted runs, one
per hash range, and each range is sorted to find its duplicates.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

KEYS_AT_ONCE = 1_000_000

_NO_NODE = -1


def find_shared_keys(node_keys_df: DataFrame, key_count: int) -> DataFrame:
    """Return ``bucket`` and ``node`` for every occurrence of a duplicated key.

    Each row of ``node_keys_df`` has a unique, non-negative ``node`` and its ``keys``: uniformly distributed 64-bit
    hashes, at most ``key_count`` across all rows. A key duplicated within a run is already known to be shared, so its
    nodes are grouped by run and its hash range receives a single sentinel. This avoids skew from sending every
    occurrence of a hot key to one task.
    """
    range_count = key_count // KEYS_AT_ONCE + 1
    run_length = KEYS_AT_ONCE

    def partition_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for run in _iter_posting_batches(batches, run_length):
            postings, is_first, is_shared = _sort_postings(run)
            if is_shared.any():
                yield pa.record_batch(
                    {
                        "lot": [-1 - run[0, 1]],
                        "postings": [postings[is_shared].tobytes()],
                    }
                )
            postings[is_shared, 1] = _NO_NODE
            postings = postings.compress(is_first, axis=0)
            range_ids = ((postings[:, 0] >> 32) + 2**31) * range_count >> 32
            starts = np.flatnonzero(np.diff(range_ids, prepend=-1))
            packed = [part.tobytes() for part in np.split(postings, starts)[1:]]
            yield pa.record_batch(
                {"lot": range_ids[starts], "postings": pa.array(packed, pa.binary())}
            )

    def find_duplicates(group: pa.Table) -> pa.Table:
        packed = b"".join(group["postings"].to_pylist())
        postings, _, is_shared = _sort_postings(
            np.frombuffer(packed, np.int64).reshape(-1, 2)
        )
        bucket, node = postings[is_shared & (postings[:, 1] != _NO_NODE)].T
        return pa.table({"bucket": bucket, "node": node})

    packed_df = node_keys_df.select("node", "keys").mapInArrow(
        partition_postings, "lot bigint, postings binary"
    )
    return packed_df.groupBy("lot").applyInArrow(
        find_duplicates, "bucket bigint, node bigint"
    )


def _iter_posting_batches(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[np.ndarray]:
    """Yield (key, node) postings in batches of roughly ``length`` rows."""
    buffer = []
    for batch in batches:
        nodes = batch["node"].take(pc.list_parent_indices(batch["keys"]))
        buffer.append(
            np.column_stack([batch["keys"].flatten().to_numpy(), nodes.to_numpy()])
        )
        if sum(map(len, buffer)) >= length:
            yield np.vstack(buffer)
            buffer = []
    if buffer:
        yield np.vstack(buffer)


def _sort_postings(postings: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the postings sorted by key, with masks for the first occurrence of each key and for duplicated keys."""
    postings = postings.take(np.argsort(postings[:, 0]), axis=0)
    is_boundary = np.ones(len(postings) + 1, bool)
    is_boundary[1:-1] = postings[1:, 0] != postings[:-1, 0]
    return postings, is_boundary[:-1], ~(is_boundary[:-1] & is_boundary[1:])
