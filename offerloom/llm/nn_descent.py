"""Build a cosine nearest-neighbour graph with NN-descent (Dong, Charikar and Li, 2011).

A graph is a table of ``node``, ``neighbor`` and ``cosine``. Nodes are a table of ``node``, ``pool`` and ``vector``,
and only nodes in the same pool are compared. A neighbour of a neighbour is likely a neighbour too, so each iteration
compares every node's neighbours pairwise, and every node keeps the nearest ones found so far.

A link is an edge that meets the similarity threshold. A node with more links than its neighbour list can hold keeps
two extra bridge edges: its farthest link and an arbitrary one. Without them, two linked dense clusters would list only
their own members and become disconnected.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr, posexplode

from offerloom.functions.sql import with_columns, named, select_columns, inline_rows
from offerloom.llm.frames import Workspace
from offerloom.operators.lookup import SkewAwareLookup

EDGE_SCHEMA = "node bigint, neighbor bigint, cosine double"
CODE_BITS = 62
MAX_BRIDGE_EDGES = 2
NODES_PER_BLOCK = 512


@dataclass(frozen=True)
class NNDescentConfig:
    """NN-descent settings. List capacity starts at ``neighbors`` and doubles as links fill it, up to ``most_neighbors``.

    Lists are initialised from ``trees`` random-hyperplane orderings, comparing nodes within about ``leaf_size``
    positions of each other. Descent stops when an iteration adds no link, or after ``most_steps`` iterations.
    """

    threshold: float = 0.98
    neighbors: int = 6
    most_neighbors: int = 24
    trees: int = 8
    leaf_size: int = 128
    most_steps: int = 8

    @property
    def is_link(self) -> str:
        return f"cosine >= {float(self.threshold)!r}D"


def directions(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return double-precision unit vectors. The inputs must be finite, non-zero and of the same dimension."""
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def seed_graph(
    nodes: DataFrame, graph: DataFrame | None, config: NNDescentConfig, attempt: int
) -> DataFrame:
    """Build neighbour lists from a new set of random projection trees and merge them into ``graph``, if given.

    Sorting by the signs of random-hyperplane projections makes each leaf of a tree contiguous. Range partitioning on
    that order keeps tasks equally sized, however the vectors are clustered.
    """

    @arrow_udf("array<bigint>")
    def compute_hash_codes(vectors: pa.Array) -> pa.Array:
        codes = np.zeros((len(vectors), config.trees), np.int64)
        dims = vectors.value_lengths().to_numpy()
        for dim in np.unique(dims):
            planes = np.random.default_rng([attempt, dim]).normal(
                size=(dim, config.trees * CODE_BITS)
            )
            signs = directions(vectors.filter(dims == dim)) @ planes > 0
            codes[dims == dim] = signs.reshape(-1, config.trees, CODE_BITS) @ (
                1 << np.arange(CODE_BITS)
            )
        return pa.FixedSizeListArray.from_arrays(codes.ravel(), config.trees).cast(
            pa.list_(pa.int64())
        )

    hashed = nodes.select(
        "node",
        "pool",
        "vector",
        posexplode(compute_hash_codes("vector")).alias("tree", "code"),
    )
    sort_keys = ("tree", "pool", "code", "node")
    sorted_nodes = hashed.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    leaves = select_columns(
        sorted_nodes,
        "node",
        "vector",
        meeting="tree || ' ' || pool",
        room=str(config.neighbors),
        worst="-2D",
    )
    candidates = _introduce(leaves, config.leaf_size, config.threshold)
    return _keep_nearest_neighbors(
        (
            candidates
            if graph is None
            else candidates.unionByName(graph.select(candidates.columns))
        ),
        config,
    )


def build_exact_graph(nodes: DataFrame, config: NNDescentConfig) -> DataFrame:
    """Build exact neighbour lists by comparing every pair of blocks in a pool. The cost is quadratic in pool size."""
    block_counts = SkewAwareLookup(
        nodes.groupBy("pool").agg(*named(blocks=f"ceil(count(*) / {NODES_PER_BLOCK})")),
        ["pool"],
        "blocks",
    )
    block_exprs = {
        "block": "pmod(xxhash64(node), blocks)",
        "other": "explode(sequence(0L, blocks - 1))",
    }
    members = with_columns(block_counts.attach(nodes), block_exprs)
    group_key = "concat_ws(' ', least(block, other), greatest(block, other), pool)"
    members = select_columns(
        members,
        "node",
        "vector",
        meeting=group_key,
        room=str(config.most_neighbors),
        worst="-2D",
    )
    partitioned = members.repartition("meeting").sortWithinPartitions("meeting")
    return _keep_nearest_neighbors(
        _introduce(partitioned, 3 * NODES_PER_BLOCK, config.threshold).filter(
            config.is_link
        ),
        config,
    )


def run_nn_descent(
    nodes: DataFrame, graph: DataFrame, config: NNDescentConfig, workspace: Workspace
) -> DataFrame:
    """Refine the graph with neighbours-of-neighbours joins until they find no more links.

    After the first iteration, only changed neighbourhoods and hubs are compared again, so the cost falls as it converges.
    """
    graph = workspace.save(graph)
    is_listed_link = f"{config.is_link} AND place <= room"
    link_count = graph.filter(is_listed_link).count()
    previous_graph = None
    max_group_size = 2 * config.most_neighbors + MAX_BRIDGE_EDGES + 1
    for step in range(config.most_steps):
        active = (
            None
            if previous_graph is None
            else workspace.save(
                _find_active_neighborhoods(graph, previous_graph, config)
            )
        )
        candidates = _introduce(
            _build_neighborhoods(nodes, graph, active, config, step),
            max_group_size,
            config.threshold,
        )
        previous_graph = graph
        graph = workspace.save(
            _keep_nearest_neighbors(
                candidates.unionByName(graph.select(candidates.columns)), config
            )
        )
        previous_count = link_count
        link_count = graph.filter(is_listed_link).count()
        if link_count == previous_count:
            break
    return graph


def _find_active_neighborhoods(
    graph: DataFrame, before: DataFrame, config: NNDescentConfig
) -> DataFrame:
    """Return the neighbourhood keys of the hubs and of both endpoints of each edge that is new or whose list grew."""
    changed_edges = graph.join(before, ["node", "neighbor", "room"], "left_anti")
    hubs = graph.groupBy("neighbor").count().filter(f"count > {config.most_neighbors}")
    return (
        select_columns(changed_edges, meeting="explode(array(node, neighbor))")
        .union(hubs.select("neighbor"))
        .distinct()
    )


def _build_neighborhoods(
    nodes: DataFrame,
    graph: DataFrame,
    active: DataFrame | None,
    config: NNDescentConfig,
    step: int,
) -> DataFrame:
    """Group each node, or each ``active`` one, with its forward and reverse neighbours under a ``meeting`` key.

    A hub's incoming edges are capped and resampled in each iteration. This bounds both the group size and the number
    of groups per node.
    """
    sample_rank = f"row_number() OVER (PARTITION BY neighbor ORDER BY xxhash64({step}, node, neighbor))"
    edges = with_columns(graph.select("node", "neighbor"), turn=sample_rank).filter(
        f"turn <= {config.most_neighbors}"
    )
    both_directions = inline_rows(
        [
            {"node": "node", "meeting": "neighbor"},
            {"node": "neighbor", "meeting": "node"},
        ]
    )
    centers = select_columns(
        graph, "node", "room", meeting="node", worst="if(place = room, cosine, -2D)"
    )
    members = edges.selectExpr(both_directions)
    if active is not None:
        members = members.join(active, "meeting", "left_semi")
        centers = centers.drop("meeting").join(active, expr("node = meeting"), "left")
    members = centers.unionByName(members, allowMissingColumns=True).groupBy("node")
    members = members.agg(
        *named(
            meetings="collect_set(meeting)",
            room=f"coalesce(max(room), {config.neighbors})",
            worst="coalesce(max(worst), -2D)",
        )
    ).filter("size(meetings) > 0")
    neighborhoods = select_columns(
        members.join(nodes, "node"),
        "node",
        "vector",
        "room",
        "worst",
        meeting="explode(meetings)",
    )
    return neighborhoods.repartition("meeting").sortWithinPartitions("meeting")


def _introduce(guests: DataFrame, reach: int, threshold: float) -> DataFrame:
    """Compare rows in each contiguous ``meeting`` group; each emits up to ``room`` edges above ``worst``, plus bridges."""

    def generate_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, windows in _iter_sliding_windows(batches, reach):
            node_ids, capacity, min_cosine = (
                rows[name].to_numpy() for name in ("node", "room", "worst")
            )
            vectors, edges = rows["vector"], []
            for window in windows:
                unit_vectors = directions(vectors[window])
                cosines = unit_vectors @ unit_vectors.T
                np.fill_diagonal(cosines, -np.inf)
                order = np.argsort(-cosines, axis=1)
                link_counts = (cosines >= threshold).sum(axis=1, keepdims=True)
                cosines = np.take_along_axis(cosines, order, axis=1)
                ranks = np.arange(len(unit_vectors))
                is_improvement = (cosines > min_cosine[window, None]) & (
                    ranks < capacity[window, None]
                )
                is_bridge = (ranks == link_counts - 1) | (
                    ranks == node_ids[window, None] % np.maximum(link_counts, 1)
                )
                source, rank = np.nonzero(
                    is_improvement | is_bridge & (link_counts > capacity[window, None])
                )
                edges.append(
                    (
                        node_ids[window][source],
                        node_ids[window][order[source, rank]],
                        cosines[source, rank],
                    )
                )
            if edges:
                yield pa.record_batch(
                    list(map(np.concatenate, zip(*edges))),
                    ["node", "neighbor", "cosine"],
                )

    return guests.mapInArrow(generate_candidates, EDGE_SCHEMA)


def _iter_sliding_windows(
    batches: Iterator[pa.RecordBatch], reach: int
) -> Iterator[tuple[pa.RecordBatch, list[slice]]]:
    """Yield overlapping windows per ``meeting`` group, such that any two rows at most ``reach`` apart share a window."""
    rows = None
    for batch in batches:
        rows = batch if rows is None else pa.concat_batches([rows[-reach:], batch])
        group_ends = pc.run_end_encode(rows["meeting"]).run_ends.to_pylist()
        yield rows, [
            slice(window_start, min(window_start + 2 * reach, stop))
            for start, stop in zip([0, *group_ends], group_ends)
            for window_start in range(start, max(stop - reach, start + 1), reach)
        ]


def _keep_nearest_neighbors(edges: DataFrame, config: NNDescentConfig) -> DataFrame:
    """Deduplicate the edges and keep each node's top ``room`` neighbours, ranked in ``place``, plus its bridge edges."""
    deduplicated = (
        edges.repartition("node")
        .groupBy("node", "neighbor")
        .agg(F.max("cosine").alias("cosine"))
    )
    ranked = with_columns(
        deduplicated,
        place="row_number() OVER (PARTITION BY node ORDER BY cosine DESC, neighbor)",
        links=f"count_if({config.is_link}) OVER (PARTITION BY node)",
    )
    doublings = f"if(links < {config.neighbors}, 0, length(bin(div(links, {config.neighbors}))))"
    capacity = (
        f"least(shiftleft({config.neighbors}, {doublings}), {config.most_neighbors})"
    )
    is_bridge = "links > room AND place IN (links, links - pmod(xxhash64(node), greatest(links - room, 1)))"
    return (
        with_columns(ranked, room=capacity)
        .filter(f"place <= room OR {is_bridge}")
        .drop("links")
    )
