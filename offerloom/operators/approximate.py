"""Approximate nearest neighbour (ANN) search for datasets too large for an all-pairs comparison.

The vector space is partitioned into small cells (``cells.py``). Each customer queries only its nearest cell, but is
a candidate in several nearby cells. That replication factor, ``reach``, is tuned against an exact search on a sample
of customers: it is the smallest value that achieves the target recall.

A customer's nearest cells fall in only a few regions, so each region's cells are grouped into bundles of bounded
size. Each customer is then shuffled once per bundle instead of once per cell.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast

from offerloom.functions.sql import (
    typed_literal,
    with_columns,
    named,
    in_list,
    select_columns,
)
from offerloom.operators.cells import MAX_CENTROIDS, Cells, region_value_expr
from offerloom.operators.kernels import Block, to_edge_batches, iter_neighbor_batches
from offerloom.operators.neighbors import (
    MAX_TASKS,
    SIMILARITY,
    VECTOR_COLUMNS,
    edge_schema,
    find_exact_neighbors,
    build_group_size_lookup,
    search_within_groups,
    is_query_expr,
)
from offerloom.operators.ordering import window_clause
from offerloom.operators.vectors import FeatureSpace
from offerloom.runtime import run_concurrently, materialize, create_small_table
from offerloom.settings import Settings

# Large enough to estimate recall to about one percentage point, regardless of dataset size.
RECALL_SAMPLE_SIZE = 500
FIRST_VISITS = 8
CELLS_PER_VISIT = 8
# Per-bundle limits on queries and on (candidate, cell) assignments.
SEARCHERS_PER_BUNDLE = 100_000
LISTINGS_PER_BUNDLE = 4_000_000
# Skew thresholds: a cell with more candidates or pairs is excluded from bundles and split into its own tiles.
CROWD_CANDIDATES = 250_000
CROWD_PAIRS = 2_000_000_000


@dataclass(frozen=True)
class ApproximateSearch:
    """A tuned ANN search, with cell assignments in ``placed`` and the recall at reach 1, 2, ... in ``recalls``."""

    placed: DataFrame
    space: FeatureSpace
    count: int
    recalls: list[float]
    reach: int

    @classmethod
    def tune(
        cls, vectors: DataFrame, space: FeatureSpace, count: int, settings: Settings
    ) -> "ApproximateSearch":
        """Build the index and find the smallest reach that achieves ``settings.recall`` for ``count`` neighbours.

        The numbers of probed regions and assigned cells double until the target is met, at worst until every
        customer is assigned to every cell. The reach defaults to 1 if there are no ground-truth neighbours.
        """
        vectors = materialize(
            select_columns(vectors, *VECTOR_COLUMNS, searches=is_query_expr(vectors))
        )
        if not space.customer_count:
            return cls(with_columns(vectors, cells="array(0)"), space, count, [], 1)
        index, ground_truth = run_concurrently(
            vectors.sparkSession,
            [
                lambda: Cells.fit(
                    vectors, space.layout, space.customer_count, settings.seed
                ),
                lambda: _sample_exact_neighbors(vectors, space, count, settings.seed),
            ],
        )
        num_probes = FIRST_VISITS
        while True:
            assignments = materialize(
                index.place(vectors, num_probes, num_probes * CELLS_PER_VISIT)
            )
            recalls = _compute_recall_curve(assignments, ground_truth)
            if not recalls or recalls[-1] >= settings.recall:
                return cls(
                    assignments,
                    space,
                    count,
                    recalls,
                    1 + sum(recall < settings.recall for recall in recalls),
                )
            num_probes *= 2

    def neighbors(self) -> DataFrame:
        """Return ``count`` neighbours per query, ranked by exact cosine, in the format of ``find_exact_neighbors``."""
        members = self._members(self._reached)
        cell_sizes = build_group_size_lookup(members)

        is_undersized = f"candidate_count <= {self.count}"
        is_large = f"candidate_count > {CROWD_CANDIDATES} OR candidate_count * searcher_count > {CROWD_PAIRS}"
        is_skewed = f"(({is_large}) AND NOT {is_undersized})"
        agg_exprs = named(
            searchers=f"sum(if({is_skewed}, 0, searcher_count))",
            listings=f"sum(if({is_skewed}, 0, candidate_count))",
            stranded=f"sum(if({is_undersized}, searcher_count, 0))",
            crowded=f"collect_list(search_group) FILTER (WHERE {is_skewed})",
            most="max(candidate_count)",
        )
        region_stats = sorted(
            cell_sizes.table.groupBy(*named(region=f"search_group DIV {MAX_CENTROIDS}"))
            .agg(*agg_exprs)
            .collect()
        )
        skewed_cells = [cell for row in region_stats for cell in row.crowded]
        fallback_count = sum(row.stranded for row in region_stats)
        edges = self._search_bundles(
            self._bundles(region_stats, skewed_cells), edge_schema(members)
        )
        if skewed_cells:
            skewed_members = cell_sizes.attach(
                members.filter(in_list("search_group", skewed_cells))
            ).filter("searcher_count > 0")
            edges = edges.unionByName(
                search_within_groups(
                    skewed_members,
                    self.space,
                    self.count,
                    max(row.most for row in region_stats),
                )
            )
        if fallback_count:
            # Cells with too few candidates also have few queries, so falling back to exact search is affordable.
            with_cell_sizes = cell_sizes.attach(
                with_columns(self.placed, search_group="cells[0]")
            )
            fallback_vectors = with_columns(
                with_cell_sizes, searches=f"searches AND {is_undersized}"
            )
            edges = edges.unionByName(
                find_exact_neighbors(
                    fallback_vectors, self.space, self.count, fallback_count
                )
            )
        return edges

    def recall_curve(self) -> DataFrame:
        """Return the sampled recall, candidate pair count and ``is_chosen`` flag for each ``reach``.

        ``pair_share`` is the pair count as a fraction of the pairs a brute-force search would compare.
        """
        count_exprs = named(candidates="count(*)", searchers="count_if(searches)")
        counts = (
            self._members("cells").groupBy("search_group", "place").agg(*count_exprs)
        )
        pair_counts = with_columns(
            counts,
            pairs=f"candidates * sum(searchers) {window_clause(['search_group'])}",
        )
        rank_totals = sorted(
            pair_counts.groupBy("place")
            .agg(*named(pairs="sum(pairs)", searchers="sum(searchers)"))
            .collect()
        )
        brute_force_pairs = (
            sum(row.searchers for row in rank_totals) * self.space.customer_count
        )
        cumulative_pairs = list(accumulate(row.pairs for row in rank_totals))
        reaches = range(1, len(rank_totals) + 1)
        columns = {
            "reach": list(reaches),
            "audited_recall": [
                max(self.recalls[:reach], default=None) for reach in reaches
            ],
            "pairs": cumulative_pairs,
            "pair_share": [
                pair_count / max(brute_force_pairs, 1)
                for pair_count in cumulative_pairs
            ],
            "is_chosen": [reach == self.reach for reach in reaches],
        }
        schema = "reach int, audited_recall double, pairs bigint, pair_share double, is_chosen boolean"
        return create_small_table(self.placed.sparkSession, columns, schema)

    @property
    def _reached(self) -> str:
        return f"slice(cells, 1, {self.reach})"

    def _bundles(self, region_stats: list[Row], crowded: list[int]) -> DataFrame:
        """Replicate each customer per ``bundle``, with its query cell (``home``) and its ``cells`` in that bundle."""
        parallelism = self.placed.sparkSession.sparkContext.defaultParallelism
        queries_per_bundle = min(
            SEARCHERS_PER_BUNDLE,
            1 + sum(row.searchers for row in region_stats) // parallelism,
        )
        bundle_counts = {
            row.region: math.ceil(
                max(
                    1,
                    row.searchers / queries_per_bundle,
                    row.listings / LISTINGS_PER_BUNDLE,
                )
            )
            for row in region_stats
        }
        bundle_offsets = dict(
            zip(bundle_counts, accumulate(bundle_counts.values(), initial=0))
        )
        region_expr = f"int(cell DIV {MAX_CENTROIDS})"
        bundle_expr = f"int({region_value_expr(bundle_offsets, region_expr)} + cell % {region_value_expr(bundle_counts, region_expr)})"
        cells_expr = (
            f"array_except({self._reached}, {typed_literal(crowded, 'array<int>')})"
        )
        assignments = select_columns(
            self.placed,
            *VECTOR_COLUMNS,
            home="if(searches, cells[0], -1)",
            cells=cells_expr,
        )
        replicated = assignments.selectExpr(
            "*",
            f"explode(array_distinct(transform(cells, cell -> {bundle_expr}))) AS bundle",
        )
        replicated = with_columns(
            replicated, cells=f"filter(cells, cell -> {bundle_expr} = bundle)"
        )
        return replicated.repartitionById(
            min(MAX_TASKS, sum(bundle_counts.values()) or 1), "bundle"
        )

    def _search_bundles(self, bundles: DataFrame, schema: str) -> DataFrame:
        """Find the nearest neighbours within each cell, skipping cells with too few candidates."""
        layout, count = self.space.layout, self.count

        def search_bundle(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            buffered = [
                (
                    batch,
                    batch["cells"].flatten(),
                    pc.list_parent_indices(batch["cells"]),
                )
                for batch in batches
            ]
            query_cells = {
                cell
                for batch, _, _ in buffered
                for cell in batch["home"].unique().to_pylist()
            }
            for cell in sorted(query_cells - {-1}):
                cell_batches = (
                    batch.take(row_indices.filter(pc.equal(cells, cell)))
                    for batch, cells, row_indices in buffered
                )
                tile = (
                    pa.Table.from_batches(cell_batches)
                    .drop_columns("cells")
                    .sort_by("customer_id")
                )
                if len(tile) <= count:
                    continue
                tile = tile.append_column(
                    "search_group", pa.array(np.full(len(tile), cell, np.int32))
                )
                query_indices = np.flatnonzero(tile["home"].to_numpy() == cell)
                for neighbor_batch in iter_neighbor_batches(
                    Block.of(tile, layout), query_indices, np.arange(len(tile)), count
                ):
                    yield from to_edge_batches(tile, neighbor_batch)

        return with_columns(
            bundles.groupBy("bundle").applyInArrow(search_bundle, schema),
            similarity=SIMILARITY,
        )

    def _members(self, cells: str) -> DataFrame:
        exploded = self.placed.selectExpr(
            *VECTOR_COLUMNS, "searches", f"posexplode({cells}) AS (place, search_group)"
        )
        return with_columns(
            exploded, searches="searches AND place = 0", is_candidate="true"
        )


def _sample_exact_neighbors(
    vectors: DataFrame, space: FeatureSpace, count: int, seed: int
) -> DataFrame:
    """Return the exact neighbours for a hash-based sample of at most ``RECALL_SAMPLE_SIZE`` queries.

    Neighbours with a cosine of 0 are excluded because all candidates are equally similar to a zero vector.
    """
    hash_expr = f"xxhash64('audit', {seed}, customer_id)"
    sample = (
        select_columns(vectors.filter("searches"), luck=hash_expr)
        .orderBy("luck")
        .take(RECALL_SAMPLE_SIZE)
    )
    flagged_vectors = with_columns(
        vectors,
        searches=(
            f"searches AND {hash_expr} <= {sample[-1].luck}L" if sample else "false"
        ),
    )
    edges = find_exact_neighbors(flagged_vectors, space, count, len(sample) or 1)
    return materialize(edges.filter("cosine != 0").select("customer_id", "neighbor_id"))


def _compute_recall_curve(
    assignments: DataFrame, ground_truth: DataFrame
) -> list[float]:
    """Return the share of true neighbours assigned to their query's cell at each reach, up to the last increase."""
    query_cells = select_columns(assignments, "customer_id", home="cells[0]").join(
        broadcast(ground_truth), "customer_id"
    )
    pairs = select_columns(assignments, "cells", neighbor_id="customer_id").join(
        broadcast(query_cells), "neighbor_id"
    )
    # A neighbour not assigned to the query's cell gets a reach of 0, so it always counts as a miss.
    counts_by_reach = dict(
        select_columns(pairs, reach="array_position(cells, home)")
        .groupBy("reach")
        .count()
        .collect()
    )
    reaches = range(1, max(1, *counts_by_reach) + 1) if counts_by_reach else ()
    return [
        hits / sum(counts_by_reach.values())
        for hits in accumulate(counts_by_reach.get(reach, 0) for reach in reaches)
    ]
