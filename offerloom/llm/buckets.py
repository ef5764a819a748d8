"""Cluster similar items that share a bucket, without enumerating all pairs in large groups of near-duplicates."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerloom.functions.sql import with_columns, named, create_empty_df, select_columns
from offerloom.llm.components import connected_components, update_components
from offerloom.llm.frames import Workspace
from offerloom.operators.lookup import SkewAwareLookup

TILE_KEY = ["bucket", "tile_row", "tile_column"]
TILE_SIDE = 1_000
# At or below this many unresolved pairs per bucket member, testing them all is cheaper than another pivot round.
PAIRS_PER_MEMBER = 4


def link_within_buckets(
    members: DataFrame,
    plausible: str,
    verify: Callable[[DataFrame], DataFrame],
    workspace: Workspace,
    resolve_remaining: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return ``node`` and ``component`` for the graph of same-bucket pairs that pass ``plausible`` and ``verify``.

    ``members`` is a materialized table of ``bucket``, ``node``, ``rank`` and a struct ``sketch``. ``plausible`` is a
    cheap predicate on two sketches ``x`` and ``y``, and ``verify`` filters candidate pairs ``(a, b)`` to true edges.
    The ranks of a candidate pair must sum to at most 0, so a member is pruned if its rank plus the bucket's lowest
    rank exceeds 0.

    The result matches an all-pairs comparison, but a pair is tested only while it is unresolved, meaning its nodes
    are in different components. Each bucket's lowest-ranked member, the pivot, is compared with the others and then
    removed. This takes linear work and merges a large group of near-duplicates. Pivot rounds continue as long as they
    halve the unresolved pairs; the rest are tested in tiles of bounded size. When many of those pass ``plausible``,
    ``resolve_remaining`` can find their edges from the remaining members using ``tile_unresolved_buckets``, without
    materializing a row per pair.
    """
    components = create_empty_df(
        workspace.spark, {"node": "bigint", "component": "bigint"}
    )
    prev_unresolved_count, has_edges = None, False
    while True:
        placed = with_columns(
            members.join(components, "node", "left"),
            component="coalesce(component, node)",
        )
        bucket_lookup = SkewAwareLookup(
            _find_unresolved_buckets(placed), ["bucket"], "size"
        )
        member_count, unresolved_count = bucket_lookup.table.agg(
            F.sum("size"), F.sum("open_pairs")
        ).first()
        if not member_count:
            return components
        placed = workspace.save(
            bucket_lookup.attach(placed).filter("rank + pivot.rank <= 0")
        )

        is_last_round = (
            prev_unresolved_count
            and not PAIRS_PER_MEMBER * member_count
            < unresolved_count
            <= prev_unresolved_count / 2
        )
        if is_last_round and resolve_remaining:
            edges = workspace.save(resolve_remaining(placed))
        else:
            pairs = workspace.save(
                (
                    _generate_unresolved_pairs
                    if is_last_round
                    else _generate_pivot_pairs
                )(placed, plausible).distinct()
            )
            edges = pairs if pairs.isEmpty() else workspace.save(verify(pairs))
        if not edges.isEmpty():
            components = (
                update_components(components, edges, workspace)
                if has_edges
                else connected_components(edges, workspace)
            )
            has_edges = True
        if is_last_round:
            return components
        members = placed.filter("node != pivot.node").select(members.columns)
        prev_unresolved_count = unresolved_count


def _find_unresolved_buckets(placed: DataFrame) -> DataFrame:
    """Return the buckets that span multiple components, each with its pivot and largest component."""
    component_stats = placed.groupBy("bucket", "component").agg(
        *named(
            n="count(*)",
            pivot="min(struct(rank, xxhash64(node) AS luck, node, component, sketch))",
        )
    )
    aggregations = named(
        size="sum(n)",
        open_pairs="(pow(sum(n), 2) - sum(pow(n, 2))) / 2",
        outsiders="sum(n) - max(n)",
        largest="max(struct(n, component)).component",
        pivot="min(pivot)",
    )
    return (
        component_stats.groupBy("bucket")
        .agg(*aggregations)
        .filter("outsiders > 0 AND pivot.rank <= 0")
    )


def _generate_pivot_pairs(placed: DataFrame, plausible: str) -> DataFrame:
    pairs = select_columns(
        placed.filter("component != pivot.component"),
        a="node",
        b="pivot.node",
        x="sketch",
        y="pivot.sketch",
    )
    return pairs.filter(plausible).select("a", "b")


def _generate_unresolved_pairs(placed: DataFrame, plausible: str) -> DataFrame:
    left_tiles, right_tiles = tile_unresolved_buckets(placed, TILE_SIDE)
    pairs = left_tiles.join(right_tiles, TILE_KEY)
    return pairs.filter(
        f"(b_component IS NULL OR a_component < b_component) AND ({plausible})"
    ).select("a", "b")


def tile_unresolved_buckets(
    placed: DataFrame, side: int
) -> tuple[DataFrame, DataFrame]:
    """Return both sides of a tiled self-join: sketches ``x`` outside a bucket's largest component, and all ``y``."""
    tile_rows = f"ceil(outsiders / {side})"
    tile_columns = f"ceil(size / {side})"
    left_tiles = select_columns(
        placed.filter("component != largest"),
        "bucket",
        tile_row=f"pmod(xxhash64(node), {tile_rows})",
        tile_column=f"explode(sequence(0L, {tile_columns} - 1))",
        a="node",
        x="sketch",
        a_component="component",
    )
    right_tiles = select_columns(
        placed,
        "bucket",
        tile_row=f"explode(sequence(0L, {tile_rows} - 1))",
        tile_column=f"pmod(xxhash64(node), {tile_columns})",
        b="node",
        y="sketch",
        b_component="nullif(component, largest)",
    )
    return left_tiles, right_tiles
