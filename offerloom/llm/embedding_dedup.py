"""Near-duplicate embedding detection using the nearest-neighbour graph edges that meet a cosine similarity threshold.

Identical vectors are deduplicated into one node. NN-descent builds the graph, and a brute-force search on a sample of
nodes measures its recall. While recall is too low, NN-descent continues from new trees, finally falling back to an
all-pairs comparison. A dense cluster of near-duplicates saturates even the largest neighbour lists, so its whole
component is used instead: its links are counted exactly but never materialized. Saturated lists can also hide the few
links between two dense components, so nearby dense components are compared directly.
"""

import logging
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerloom.functions.sql import (
    with_columns,
    literal,
    named,
    select_columns,
    inline_rows,
)
from offerloom.llm.components import connected_components
from offerloom.llm.frames import Workspace, broadcast_if_small
from offerloom.llm.nn_descent import (
    NNDescentConfig,
    run_nn_descent,
    directions,
    build_exact_graph,
    seed_graph,
)
from offerloom.operators.lookup import SkewAwareLookup

TILE_SIDE = 1_024
# Margin in radians added to angular bounds, well above the rounding error of arccos near 1.
ANGLE_TOLERANCE = 1e-5
IS_COMPARABLE = (
    "label IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    " AND exists(embedding, x -> x != 0)"
)


@dataclass(frozen=True)
class RecallAuditConfig:
    """Recall is measured by brute force on rows whose id is a multiple of ``every``, plus about ``probes`` more.

    NN-descent runs up to ``attempts`` times to reach ``least_recall`` on them, then falls back to the exact graph.
    """

    every: int = 100
    probes: int = 2_000
    least_recall: float = 0.99
    attempts: int = 4


def embedding_components(
    embeddings: DataFrame,
    config: NNDescentConfig = NNDescentConfig(),
    audit: RecallAuditConfig = RecallAuditConfig(),
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id``, ``kept`` and ``audited_recall`` for each row.

    Rows are linked only if they have the same label and vector dimension. A row has no links if its label is null, or
    if its vector is null, empty, zero or has a null or non-finite element. Each component is identified by its smallest
    id, which is kept. Duplicate rows link to each other, and a row with a null id is never kept. The cosine threshold
    is inclusive. Recall is null if no probe has a true neighbour.
    """
    pool_expr = "size(embedding) || ' ' || string(label)"
    digest_expr = f"if({IS_COMPARABLE}, struct({pool_expr} AS pool, xxhash64(embedding) AS x, xxhash64(1, embedding) AS y), NULL)"
    keyed = select_columns(embeddings, "vec_id", vector="embedding", digest=digest_expr)
    with Workspace(embeddings.sparkSession, "embeddings") as workspace:
        unique_vectors = keyed.filter("digest IS NOT NULL").groupBy("digest", "vector")
        is_probe = f"any(try_cast(vec_id AS BIGINT) % {audit.every} = 0)"
        unique_vectors = unique_vectors.agg(
            *named(copies="count(*)", first_id="min(vec_id)", is_probe=is_probe)
        )
        nodes = workspace.save(
            with_columns(
                unique_vectors, pool="digest.pool", node="monotonically_increasing_id()"
            )
        )

        ground_truth, graph = (
            workspace.save(
                _count_probe_neighbors(nodes, config.threshold, audit.probes)
            ),
            None,
        )
        for attempt in range(audit.attempts + 1):
            if attempt < audit.attempts:
                graph = run_nn_descent(
                    nodes, seed_graph(nodes, graph, config, attempt), config, workspace
                )
            else:
                logging.getLogger(__name__).warning(
                    "the recall of NN-descent stays short; comparing all pairs"
                )
                graph = workspace.save(build_exact_graph(nodes, config))
            link_counts = workspace.save(
                _count_links(nodes, graph.filter(config.is_link), config, workspace)
            )
            recall = (
                ground_truth.join(link_counts, "node", "left")
                .selectExpr("avg(coalesce(partners, 0) / actual)")
                .first()[0]
            )
            if recall is None or recall >= audit.least_recall:
                break

        members = with_columns(
            nodes.drop("vector").join(link_counts, "node", "left"),
            component="coalesce(component, node)",
        )
        members = with_columns(
            members, n_links="copies - 1 + coalesce(partners, 0)"
        ).filter("n_links > 0")
        min_ids = members.groupBy("component").agg(
            *named(component_id="min(first_id)", n="count(*)")
        )
        results = (
            SkewAwareLookup(min_ids, ["component"], "n")
            .attach(members)
            .select("digest", "copies", "n_links", "component_id")
        )
        rows = SkewAwareLookup(results, ["digest"], "copies").attach(
            keyed.filter("digest IS NOT NULL").drop("vector")
        )
        rows = rows.unionByName(
            keyed.filter("digest IS NULL").select("vec_id"), allowMissingColumns=True
        )
    rows = select_columns(
        rows,
        "vec_id",
        n_links="coalesce(n_links, 0)",
        component_id="coalesce(component_id, vec_id)",
    )
    return with_columns(
        rows,
        kept="coalesce(vec_id = component_id, false)",
        audited_recall=f"double({literal(recall)})",
    )


def _count_links(
    nodes: DataFrame, links: DataFrame, config: NNDescentConfig, workspace: Workspace
) -> DataFrame:
    """Return each linked ``node`` with its ``component`` and ``partners``, the total row count of the nodes it links to."""
    pairs = workspace.save(
        select_columns(
            links, a="least(node, neighbor)", b="greatest(node, neighbor)"
        ).distinct()
    )
    components = connected_components(pairs, workspace)
    saturated = select_columns(
        links.filter(f"place = {config.most_neighbors}"), "node", is_full="true"
    )
    sizes = (
        components.join(saturated, "node", "left")
        .groupBy("component")
        .agg(*named(n="count(*)", crowd="any(is_full)"))
    )
    members = SkewAwareLookup(sizes.filter("crowd"), ["component"], "n").attach(
        components
    )

    edges = pairs.selectExpr(
        inline_rows([{"node": "a", "other": "b"}, {"node": "b", "other": "a"}])
    )
    sparse_edges = edges.join(
        select_columns(nodes, other="node", partners="copies"), "other"
    ).join(members.filter("n IS NULL"), "node")
    counts = sparse_edges.select("node", "component", "partners")
    dense_nodes = workspace.save(
        members.filter("n IS NOT NULL").join(
            nodes.select("node", "pool", "copies", "vector"), "node"
        )
    )
    if not dense_nodes.isEmpty():
        dense_nodes = _merge_dense_components(dense_nodes, config.threshold, workspace)
        counts = counts.unionByName(
            _count_links_in_components(dense_nodes, config.threshold, workspace)
        )
    return counts.groupBy("node", "component").agg(F.sum("partners").alias("partners"))


def _merge_dense_components(
    dense_nodes: DataFrame, threshold: float, workspace: Workspace
) -> DataFrame:
    """Merge dense components that have a link between them and return the updated ``dense_nodes``."""
    reach = math.acos(max(-1.0, min(threshold, 1.0))) + ANGLE_TOLERANCE
    angle_expr = f"acos(greatest(-1D, least(1D, coalesce({_centroid_cosine_expr()}, {{unknown}}))))".format
    # A component with a zero centroid has a radius of pi, so any member can serve as its centre.
    ball_aggs = named(
        centre="first(if(exists(centre, x -> x != 0), centre, vector))",
        radius=f"max({angle_expr(unknown='-1D')})",
    )
    balls = workspace.save(
        _with_centroid(dense_nodes).groupBy("pool", "component", "n").agg(*ball_aggs)
    )
    nearby_pairs = workspace.save(_find_nearby_balls(balls, reach))
    if nearby_pairs.isEmpty():
        return dense_nodes

    nearby_balls = workspace.save(
        nearby_pairs.join(
            select_columns(balls, "centre", "radius", other="component"), "other"
        )
    )
    candidates = dense_nodes.join(
        broadcast_if_small(nearby_balls, "48 + 8 * size(centre)"), "component"
    )
    candidates = candidates.filter(
        f"{angle_expr(unknown='1D')} <= radius + {literal(reach)}"
    )
    links = workspace.save(
        _find_boundary_links(
            workspace.save(candidates.select("component", "other", "node", "vector")),
            threshold,
        )
    )
    if links.isEmpty():
        return dense_nodes

    merges = connected_components(links, workspace).toDF("component", "merged")
    sizes = (
        merges.join(balls, "component").groupBy("merged").agg(*named(total="sum(n)"))
    )
    merged = SkewAwareLookup(
        merges.join(sizes, "merged"), ["component"], "total"
    ).attach(dense_nodes)
    return with_columns(
        merged, component="coalesce(merged, component)", n="coalesce(total, n)"
    ).select(dense_nodes.columns)


def _find_nearby_balls(balls: DataFrame, reach: float) -> DataFrame:
    """Return symmetric ``(component, other)`` pairs within a pool whose bounding balls are at most ``reach`` radians apart."""
    pools = SkewAwareLookup(
        balls.groupBy("pool").agg(*named(blocks=f"ceil(count(*) / {TILE_SIDE})")),
        ["pool"],
        "blocks",
    )
    tiled = with_columns(
        pools.attach(balls),
        block="pmod(xxhash64(component), blocks)",
        other="explode(sequence(0L, blocks - 1))",
    )
    tiled = with_columns(
        tiled, low="least(block, other)", high="greatest(block, other)"
    )

    def find_nearby_pairs(tile: pa.Table) -> pa.Table:
        component, radius, block, low, high = (
            tile[n].to_numpy() for n in ("component", "radius", "block", "low", "high")
        )
        unit_vectors = directions(tile["centre"])
        left = block == low
        right = block == high
        gaps = (
            np.arccos(np.clip(unit_vectors[left] @ unit_vectors[right].T, -1, 1))
            - radius[left, None]
            - radius[right]
        )
        a, b = np.nonzero((gaps <= reach) & (component[left, None] != component[right]))
        return pa.table({"a": component[left][a], "b": component[right][b]})

    pairs = tiled.groupBy("pool", "low", "high").applyInArrow(
        find_nearby_pairs, "a bigint, b bigint"
    )
    return pairs.selectExpr(
        inline_rows(
            [{"component": "a", "other": "b"}, {"component": "b", "other": "a"}]
        )
    ).distinct()


def _find_boundary_links(candidates: DataFrame, threshold: float) -> DataFrame:
    """Return linked component pairs ``(a, b)``. ``candidates`` holds the nodes of ``component`` in range of ``other``."""
    block_counts = candidates.groupBy("component", "other").agg(
        *named(blocks=f"ceil(count(*) / {TILE_SIDE})")
    )
    grids = block_counts.join(
        block_counts.toDF("other", "component", "other_blocks"), ["component", "other"]
    )
    with_grid = (
        SkewAwareLookup(grids, ["component", "other"], "blocks")
        .attach(candidates)
        .filter("blocks IS NOT NULL")
    )
    tiled = with_columns(
        with_grid,
        block="pmod(xxhash64(node), blocks)",
        faced="explode(sequence(0L, other_blocks - 1))",
    )
    tiled = select_columns(
        tiled,
        "vector",
        is_left="component < other",
        a="least(component, other)",
        b="greatest(component, other)",
        tile_row="if(component < other, block, faced)",
        tile_column="if(component < other, faced, block)",
    )

    def emit_pair_if_linked(tile: pa.Table) -> pa.Table:
        unit_vectors = directions(tile["vector"])
        left = tile["is_left"].to_numpy()
        return tile.select(["a", "b"]).slice(
            0, int((unit_vectors[left] @ unit_vectors[~left].T >= threshold).any())
        )

    return tiled.groupBy("a", "b", "tile_row", "tile_column").applyInArrow(
        emit_pair_if_linked, "a bigint, b bigint"
    )


def _count_links_in_components(
    dense_nodes: DataFrame, threshold: float, workspace: Workspace
) -> DataFrame:
    """Return partial ``partners`` counts for each node within its component.

    Core nodes, those within half the threshold angle of the centroid, are all linked by the triangle inequality and
    need no pairwise comparison. Only the remaining boundary (rim) nodes are compared with all members, in tiles.
    """
    dense_nodes = workspace.save(_with_core_flag(dense_nodes, threshold))
    grids = dense_nodes.groupBy("component", "n").agg(
        *named(
            core_rows="sum(if(is_core, copies, 0))",
            rim_blocks=f"ceil(count_if(NOT is_core) / {TILE_SIDE})",
            core_blocks=f"ceil(count_if(is_core) / {TILE_SIDE})",
        )
    )
    with_grid = SkewAwareLookup(grids, ["component"], "n").attach(dense_nodes.drop("n"))
    core_counts = select_columns(
        with_grid.filter("is_core"), "node", "component", partners="core_rows - copies"
    )

    block_expr = "if(is_core, rim_blocks + pmod(xxhash64(node), core_blocks), pmod(xxhash64(node), rim_blocks))"
    other_blocks_expr = (
        "explode(sequence(0L, rim_blocks + if(is_core, 0, core_blocks) - 1))"
    )
    tiled = with_columns(
        with_grid.filter("rim_blocks > 0"), block=block_expr, other=other_blocks_expr
    )
    tiled = with_columns(
        tiled, low="least(block, other)", high="greatest(block, other)"
    )

    def count_tile_links(tile: pa.Table) -> pa.Table:
        node, copies, block, low, high = (
            tile[name].to_numpy() for name in ("node", "copies", "block", "low", "high")
        )
        unit_vectors = directions(tile["vector"])
        left = block == low
        right = block == high
        is_link = (unit_vectors[left] @ unit_vectors[right].T >= threshold) & (
            node[left, None] != node[right]
        )
        counts = np.zeros(len(tile), np.int64)
        counts[left], counts[right] = is_link @ copies[right], copies[left] @ is_link
        return tile.select(["node", "component"]).append_column("partners", [counts])

    tile_keys = ("component", "low", "high")
    tiles = tiled.select(*tile_keys, "block", "node", "copies", "vector").groupBy(
        *tile_keys
    )
    return core_counts.unionByName(
        tiles.applyInArrow(
            count_tile_links, "node bigint, component bigint, partners bigint"
        )
    )


def _with_core_flag(dense_nodes: DataFrame, threshold: float) -> DataFrame:
    min_cosine = literal(math.sqrt((1 + threshold) / 2) + 1e-9)
    return with_columns(
        _with_centroid(dense_nodes),
        is_core=f"coalesce({_centroid_cosine_expr()} >= {min_cosine}, false)",
    ).drop("centre")


def _with_centroid(dense_nodes: DataFrame) -> DataFrame:
    coordinates = dense_nodes.selectExpr(
        "component", "n", "posexplode(vector) AS (axis, value)"
    )
    means = coordinates.groupBy("component", "n", "axis").agg(
        *named(mean="sum(value / n)")
    )
    centroids = means.groupBy("component", "n").agg(
        *named(centre="sort_array(collect_list((axis, mean))).mean")
    )
    return SkewAwareLookup(centroids, ["component"], "n").attach(dense_nodes.drop("n"))


def _centroid_cosine_expr() -> str:
    """Build a SQL expression for the cosine similarity of ``vector`` and ``centre``, null where undefined."""

    def dot(left: str, right: str) -> str:
        return f"aggregate(zip_with({left}, {right}, (x, y) -> double(x) * y), 0D, (sum, x) -> sum + x)"

    norm_product = f"sqrt({dot('vector', 'vector')}) * sqrt({dot('centre', 'centre')})"
    return f"nanvl(try_divide({dot('vector', 'centre')}, {norm_product}), NULL)"


def _count_probe_neighbors(
    nodes: DataFrame, threshold: float, n_extra_probes: int
) -> DataFrame:
    """Return each probe ``node`` that has neighbours with its ``actual`` neighbour count, using tiled brute force."""
    is_sampled = (
        f"pmod(xxhash64(pool, vector), {max(nodes.count(), 1)}) < {n_extra_probes}"
    )
    nodes = select_columns(
        nodes,
        "node",
        "pool",
        "vector",
        "copies",
        is_probe=f"coalesce(is_probe, false) OR {is_sampled}",
    )
    grid_aggs = named(
        tile_rows=f"ceil(count_if(is_probe) / {4 * TILE_SIDE})",
        tile_columns=f"ceil(count(*) / {TILE_SIDE})",
    )
    with_grid = (
        SkewAwareLookup(nodes.groupBy("pool").agg(*grid_aggs), ["pool"], "tile_columns")
        .attach(nodes)
        .filter("tile_rows > 0")
    )
    hash_block = "pmod(xxhash64(node), {})".format
    all_blocks = "explode(sequence(0L, {} - 1))".format
    probes = with_columns(
        with_grid.filter("is_probe"),
        tile_row=hash_block("tile_rows"),
        tile_column=all_blocks("tile_columns"),
    )
    candidates = with_columns(
        with_grid,
        is_probe="false",
        tile_row=all_blocks("tile_rows"),
        tile_column=hash_block("tile_columns"),
    )

    def count_tile_links(tile: pa.Table) -> pa.Table:
        node, copies, is_probe = (
            tile[name].to_numpy() for name in ("node", "copies", "is_probe")
        )
        unit_vectors = directions(tile["vector"])
        counts = (
            (unit_vectors[is_probe] @ unit_vectors[~is_probe].T >= threshold)
            & (node[is_probe, None] != node[~is_probe])
        ) @ copies[~is_probe]
        return pa.table({"node": node[is_probe], "actual": counts}).filter(counts > 0)

    tiles = probes.unionByName(candidates).groupBy("pool", "tile_row", "tile_column")
    return (
        tiles.applyInArrow(count_tile_links, "node bigint, actual bigint")
        .groupBy("node")
        .agg(*named(actual="sum(actual)"))
    )
