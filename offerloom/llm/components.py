"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from functools import partial

from pyspark.sql import DataFrame

from offerloom.functions.sql import with_columns, named, select_columns
from offerloom.llm.frames import Workspace, fits_broadcast, adaptive_left_join

# A star graph needs two steps under one node ordering to collapse; a long path contracts fastest under a new ordering.
STEPS_PER_ORDERING = 4


def connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Return each non-isolated ``node`` in the materialized edges ``(a, b)`` and its ``component`` representative.

    In each step, every node points to the first node of its neighbourhood in a random ordering, and merges into the
    node three pointer hops away. Self-loops are dropped. The graph never grows, the expected number of steps is
    logarithmic, and the edges of high-degree nodes are partially aggregated before the shuffle.
    """
    edges = edges.select("a", "b").filter("a != b")
    relabel = partial(_relabel_components, is_small=fits_broadcast(edges, "32"))
    merges = []
    while not edges.isEmpty():
        rank = f"xxhash64({len(merges) // STEPS_PER_ORDERING}, {{}})".format
        candidates = select_columns(
            edges,
            node="explode(array(a, b))",
            target=f"if({rank('a')} < {rank('b')}, a, b)",
        )
        pointers = workspace.save(
            candidates.groupBy("node").agg(
                *named(component=f"min_by(target, {rank('target')})")
            )
        )
        merge = workspace.save(
            relabel(relabel(pointers, "component", pointers), "component", pointers)
        )
        contracted_edges = relabel(relabel(edges, "a", merge), "b", merge).filter(
            "a != b"
        )
        edges = workspace.save(
            select_columns(
                contracted_edges, a="least(a, b)", b="greatest(a, b)"
            ).distinct()
        )
        merges.append(merge)

    components = merges.pop() if merges else edges.toDF("node", "component")
    for merge in reversed(merges):
        components = workspace.save(relabel(merge, "component", components))
    return components


def update_components(
    components: DataFrame, new_edges: DataFrame, workspace: Workspace
) -> DataFrame:
    """Update ``components`` incrementally, contracting only ``new_edges``. Both inputs must be materialized."""
    is_small = fits_broadcast(components, "16")
    component_edges = workspace.save(
        _relabel_components(
            _relabel_components(new_edges, "a", components, is_small),
            "b",
            components,
            is_small,
        ).distinct()
    )
    merges = connected_components(component_edges, workspace)
    relabelled = _relabel_components(
        components, "component", merges, fits_broadcast(component_edges, "32")
    )
    return workspace.save(relabelled.unionByName(merges).distinct())


def _relabel_components(
    table: DataFrame, column: str, merge: DataFrame, is_small: bool
) -> DataFrame:
    joined = adaptive_left_join(table, merge.toDF(column, "merged"), column, is_small)
    return with_columns(joined, {column: f"coalesce(merged, {column})"}).select(
        table.columns
    )
