"""Top-k inner product search within one tile of queries and candidates, scanning in norm order (Li et al., 2017).

Two Cauchy-Schwarz bounds prune the scan without losing results. A query stops once its norm times that of the next
candidate falls below its k-th best score. A pair is pruned if its partial inner product over the leading singular
directions, plus the product of the residual norms, falls below that score. Remaining pairs are scored in integers.
"""

from typing import NamedTuple

import numpy as np

QUERIES_AT_ONCE = 512
CANDIDATES_AT_ONCE = 2_048
PAIRS_AT_ONCE = 8_192
# Sentinel below every score: the threshold of a query that has fewer than k results so far.
NO_THRESHOLD = -(2**62)


class Vectors(NamedTuple):
    """Integer ``points`` with their ids and norms. The inner product of two ``sketches`` bounds that of the points."""

    ids: np.ndarray
    points: np.ndarray
    lengths: np.ndarray
    sketches: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, points: np.ndarray, basis: np.ndarray) -> "Vectors":
        """Compute norms and sketches. ``basis`` has orthonormal columns; each sketch ends in a float32 rounding margin."""
        values = points.astype(np.float64)
        projections = values @ basis
        norms = np.linalg.norm(values, axis=1) * (1 + 1e-12)
        residuals = np.linalg.norm(values - projections @ basis.T, axis=1)
        margins = norms * np.sqrt(
            2 * (projections.shape[1] + 4) * np.finfo(np.float32).eps
        )
        return cls(
            ids,
            points.astype(np.int64),
            norms,
            np.column_stack([projections, residuals, margins]).astype("f4"),
        )

    def take(self, rows: np.ndarray | slice) -> "Vectors":
        return Vectors(*(column[rows] for column in self))


class Hits(NamedTuple):
    """Parallel arrays of query row index, candidate id and their inner product."""

    query: np.ndarray
    vec_id: np.ndarray
    score: np.ndarray


def find_top_k_in_tile(
    queries: Vectors,
    thresholds: np.ndarray,
    candidates: Vectors,
    count: int,
    exclude_self: bool,
) -> tuple[Hits, int]:
    """Return each query's top ``count`` candidates that pass its threshold, and the number of pairs scored in full.

    Each row of ``thresholds`` is a score and an id. Passing takes a higher score, or the same score and a smaller id.
    """
    candidates = _sort_and_cap_duplicates(candidates, count + exclude_self)
    results = [Hits(*np.empty((3, 0), np.int64))]
    n_scored = 0
    for start in range(0, len(thresholds), QUERIES_AT_ONCE):
        batch = slice(start, start + QUERIES_AT_ONCE)
        hits, n_pairs = _scan_candidates(
            queries.take(batch), thresholds[batch], candidates, count, exclude_self
        )
        results.append(hits._replace(query=hits.query + start))
        n_scored += n_pairs
    return Hits(*map(np.concatenate, zip(*results))), n_scored


def _sort_and_cap_duplicates(candidates: Vectors, max_copies: int) -> Vectors:
    """Sort by descending norm, keeping the ``max_copies`` smallest ids of equal vectors, as no others can be results."""
    points = np.ascontiguousarray(candidates.points)
    _, groups = np.unique(
        points.view(f"V{points.itemsize * points.shape[1]}").ravel(),
        return_inverse=True,
    )
    order = np.lexsort((candidates.ids, groups))
    groups, ids = groups[order], candidates.ids[order]
    id_ranks = np.cumsum(ids != np.roll(ids, 1))
    selected = order[id_ranks - id_ranks[np.searchsorted(groups, groups)] < max_copies]
    return candidates.take(
        selected[np.lexsort((candidates.ids[selected], -candidates.lengths[selected]))]
    )


def _scan_candidates(
    queries: Vectors,
    thresholds: np.ndarray,
    candidates: Vectors,
    count: int,
    exclude_self: bool,
) -> tuple[Hits, int]:
    threshold_scores, threshold_ids = thresholds.T.copy()
    top_k = Hits(*np.empty((3, 0), np.int64))
    start = 0
    n_scored = 0
    while start < len(candidates.ids):
        active = np.flatnonzero(
            queries.lengths * candidates.lengths[start] >= threshold_scores
        )
        if not len(active):
            break
        # Start with a small batch and double it, since the thresholds rise quickly at first.
        batch = candidates.take(
            slice(start, start + min(start + count + 1, CANDIDATES_AT_ONCE))
        )
        start += len(batch.ids)

        bounds = queries.sketches[active] @ batch.sketches.T
        pair_indices = np.flatnonzero(
            bounds >= threshold_scores[active, None].astype(np.float32)
        )
        query = active[pair_indices // len(batch.ids)]
        row = pair_indices % len(batch.ids)
        min_scores = threshold_scores[query] + (batch.ids[row] >= threshold_ids[query])
        is_eligible = (bounds.ravel()[pair_indices] >= min_scores) & ~(
            exclude_self & (batch.ids[row] == queries.ids[query])
        )
        query = query[is_eligible]
        row = row[is_eligible]
        min_scores = min_scores[is_eligible]

        scores = _compute_inner_products(queries.points, query, batch.points, row)
        n_scored += len(scores)
        if (is_hit := scores >= min_scores).any():
            top_k, ranks = _merge_top_k(
                top_k,
                Hits(query[is_hit], batch.ids[row[is_hit]], scores[is_hit]),
                count,
            )
            is_kth = ranks == count
            (
                threshold_scores[top_k.query[is_kth]],
                threshold_ids[top_k.query[is_kth]],
            ) = (top_k.score[is_kth], top_k.vec_id[is_kth])
    return top_k, n_scored


def _compute_inner_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    scores = np.empty(len(left_rows), np.int64)
    for start in range(0, len(scores), PAIRS_AT_ONCE):
        batch = slice(start, start + PAIRS_AT_ONCE)
        scores[batch] = np.einsum(
            "ij,ij->i",
            left.take(left_rows[batch], axis=0),
            right.take(right_rows[batch], axis=0),
        )
    return scores


def _merge_top_k(existing: Hits, new: Hits, count: int) -> tuple[Hits, np.ndarray]:
    """Merge the hits and return the top ``count`` per query with their 1-based ranks."""
    query, vec_id, score = map(np.concatenate, zip(existing, new))
    order = np.lexsort((vec_id, -score, query))
    ranks = np.arange(1, len(order) + 1) - np.searchsorted(query[order], query[order])
    selected = order[ranks <= count]
    return (
        Hits(query[selected], vec_id[selected], score[selected]),
        ranks[ranks <= count],
    )
