"""Brute-force reference implementations of the computations that can't be expressed in SQL."""

import hashlib

import numpy as np
import pandas as pd

from offerloom.catalog import FLAG_COLUMNS, PRODUCTS
from offerloom.presets import SIGNALS
from tests.sql_checks import SqlResults

KEY = ["customer_id", "product_code"]


def vectors(sql: SqlResults, column: str) -> pd.DataFrame:
    """Return the dense feature matrix, indexed by ascending customer id."""
    long_df = sql.result("weighted_feature_matrix").to_pandas()
    return (
        long_df.pivot(index="customer_id", columns="feature", values=column)
        .fillna(0)
        .sort_index()
    )


def snapshot(sql: SqlResults) -> pd.DataFrame:
    return (
        sql.result("customer_snapshot")
        .to_pandas()
        .set_index("customer_id")
        .sort_index()
    )


def sort_by_seeded_hash(customers, seed: int = 42) -> list:
    return sorted(
        customers,
        key=lambda customer: (
            hashlib.md5(f"{seed}|{customer}".encode()).hexdigest(),
            customer,
        ),
    )


def cosines(matrix: pd.DataFrame) -> pd.DataFrame:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    unit_vectors = matrix.to_numpy() / np.where(norms > 0, norms, 1)
    return pd.DataFrame(unit_vectors @ unit_vectors.T, matrix.index, matrix.index)


def nearest(similarities: pd.DataFrame, customer, candidates, count: int) -> list:
    scores = similarities.loc[customer].round(9).to_dict()
    return sorted(
        (other for other in candidates if other != customer),
        key=lambda other: (-scores[other], other),
    )[:count]


def compute_cluster_votes(
    matrix: pd.DataFrame,
    customers: pd.DataFrame,
    clusters: pd.Series,
    count: int,
    max_candidates: int,
) -> pd.DataFrame:
    """Compute the score, support and rank of each customer-product pair by k-NN voting within each cluster."""
    similarities = cosines(matrix)
    holdings = customers[list(FLAG_COLUMNS.values())]
    rows = []
    for members in clusters.groupby(clusters).groups.values():
        candidates = sort_by_seeded_hash(members)[:max_candidates]
        for customer in members:
            neighbors = nearest(similarities, customer, candidates, count)
            weights = similarities.loc[customer, neighbors].clip(lower=0).to_numpy()
            neighbor_flags = holdings.loc[neighbors].to_numpy()
            customer_flags = holdings.loc[customer].to_numpy()
            scores, support = weights @ neighbor_flags / (weights.sum() or 1) * (
                1 - customer_flags
            ), neighbor_flags.sum(axis=0)
            top_slots = sorted(
                np.flatnonzero(customer_flags == 0),
                key=lambda slot: (-round(scores[slot], 9), -support[slot]),
            )[:3]
            for slot, product_code in enumerate(PRODUCTS):
                rank = top_slots.index(slot) + 1 if slot in top_slots else np.nan
                rows.append(
                    (
                        customer,
                        product_code,
                        scores[slot],
                        support[slot],
                        weights.max(initial=0),
                        len(candidates),
                        rank,
                    )
                )
    metric_columns = [
        "knn_score",
        "neighbor_support",
        "top_similarity",
        "reference_size",
        "recommendation_rank",
    ]
    return pd.DataFrame(rows, columns=KEY + metric_columns).set_index(KEY).sort_index()


def hit_rates(ranks: pd.Series, pairs: pd.DataFrame) -> dict[str, float]:
    """Compute hit rates at 1, 2 and 3, and MRR, for ``pairs``. ``ranks`` is indexed by customer and product."""
    pair_ranks = ranks.reindex(pd.MultiIndex.from_frame(pairs[KEY]))
    return {f"hit_rate_at_{k}": (pair_ranks <= k).mean() for k in (1, 2, 3)} | {
        "mrr": (1 / pair_ranks).fillna(0).mean()
    }


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ centroids.T
        + (centroids**2).sum(axis=1)
    )


def best_kmeans_cost(points: np.ndarray, count: int, num_restarts: int = 10) -> float:
    rng, costs = np.random.default_rng(0), []
    for _ in range(num_restarts):
        centroids = points[[rng.integers(len(points))]]
        while len(centroids) < count:
            min_sq_distances = squared_distances(points, centroids).min(axis=1).clip(0)
            centroids = np.vstack(
                [
                    centroids,
                    points[
                        rng.choice(
                            len(points), p=min_sq_distances / min_sq_distances.sum()
                        )
                    ],
                ]
            )
        labels = None
        while not np.array_equal(
            labels, labels := squared_distances(points, centroids).argmin(axis=1)
        ):
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        costs.append(squared_distances(points, centroids).min(axis=1).sum())
    return min(costs)


def fit_balanced_logistic(signals: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a logistic regression with Newton's method and return the coefficients followed by the intercept.

    The objective is the class-weighted log loss plus half the squared L2 norm of the coefficients.
    """
    design = np.column_stack([signals, np.ones(len(signals))])
    weights = len(labels) / (2 * np.bincount(labels)[labels])
    penalty = np.diag([1.0] * signals.shape[1] + [0.0])
    params = np.zeros(design.shape[1])
    for _ in range(50):
        predicted = 1 / (1 + np.exp(-design @ params))
        gradient = design.T @ (weights * (predicted - labels)) + penalty @ params
        hessian = (design.T * weights * predicted * (1 - predicted)) @ design + penalty
        params -= np.linalg.solve(hessian, gradient)
    return params


class ExactModel:
    """Reference logistic regression model, with its fitted parameters and the scored feature-month rows."""

    def __init__(self, sql: SqlResults):
        df = sql.result("hybrid_scores").to_pandas().query("month_period == '2026-06'")
        df = df.merge(sql.result("conversion_labels").to_pandas()).merge(
            sql.result("customer_split").to_pandas()
        )
        train_df = df.query("split_name == 'train' and has_product == 0")
        self.means = train_df[list(SIGNALS)].mean()
        self.deviations = train_df[list(SIGNALS)].std(ddof=0)
        standardised = (df[list(SIGNALS)] - self.means) / self.deviations
        self.solution = fit_balanced_logistic(
            standardised.loc[train_df.index], train_df.converted.to_numpy()
        )
        self.weights = self.solution[:-1].clip(0) / self.solution[:-1].clip(0).sum()
        df["conversion_probability"] = 1 / (
            1 + np.exp(-(standardised @ self.solution[:-1] + self.solution[-1]))
        )
        df["probability_score"] = df.conversion_probability * (1 - df.has_product)
        df["weighted_score"] = df[list(SIGNALS)] @ self.weights * (1 - df.has_product)
        self.rows = df.sort_values(KEY, ignore_index=True)
        self.tested = self.rows.query("split_name == 'test' and has_product == 0")


def rank_top_products(df: pd.DataFrame, score_column: str) -> pd.Series:
    """Rank the top 3 products that each customer doesn't hold, breaking ties by catalog order."""
    df = df.query("has_product == 0")
    df = df.assign(
        level=-df[score_column].round(9), slot=df.product_code.map(PRODUCTS.index)
    )
    ranks = (
        df.sort_values(["level", "slot"])
        .set_index(KEY)
        .groupby("customer_id")
        .cumcount()
        + 1
    )
    return ranks[ranks <= 3].sort_index()


def ranking_quality(scores: pd.Series, labels: pd.Series) -> dict[str, float]:
    scores, labels = scores.round(9).to_numpy(), labels.to_numpy()
    positives = scores[labels == 1]
    negatives = scores[labels == 0]
    return {
        "roc_auc": ((np.sign(positives[:, None] - negatives) + 1) / 2).mean(),
        "average_precision": np.mean(
            [labels[scores >= score].mean() for score in positives]
        ),
    }


def parse_csv_records(text: str | None) -> list[list[str]] | None:
    """Parse CSV text into records one character at a time. Return None if it is malformed or has no records."""
    text = (text or "").removeprefix("\N{BYTE ORDER MARK}")
    records = []
    fields = []
    field = ""
    state = "start"
    pos = 0
    while pos <= len(text):
        token = (
            "\r\n"
            if state != "quoted" and text.startswith("\r\n", pos)
            else text[pos : pos + 1]
        )
        pos += len(token) or 1
        if state == "quoted":
            if token == "":
                return None
            state, field = (
                ("closed", field) if token == '"' else ("quoted", field + token)
            )
        elif token == ",":
            fields = [*fields, field]
            field = ""
            state = "start"
        elif token in ("\n", "\r\n", ""):
            if fields or state != "start":
                records.append([*fields, field])
            fields, field, state = [], "", "start"
        elif token == '"' and state != "plain":
            state, field = "quoted", field + '"' * (state == "closed")
        elif state == "closed":
            return None
        else:
            state, field = "plain", field + token
    return records or None
