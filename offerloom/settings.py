"""Job configuration and validation."""

import re
from dataclasses import dataclass, field

OUTLIER_METHODS = ("iqr", "quantile", "none")
MONTH_PATTERN = "[0-9]{4}-(0[1-9]|1[0-2])"


def _setting(default, description: str):
    return field(default=default, metadata={"help": description})


@dataclass(frozen=True)
class Settings:
    """User-configurable parameters. Each field is also a command-line option of the jobs that use it."""

    top_n: int = _setting(3, "offers per customer")
    seed: int = _setting(42, "seed of splits, samples and k-means starts")
    feature_month: str = _setting(
        "2026-06", "month whose scores are compared with the conversions"
    )
    snapshot_month: str = _setting(
        "", "month as of which look-alikes are found, as YYYY-MM; else all data count"
    )
    test_share: float = _setting(0.25, "share of customers kept out of training")
    neighbors: int = _setting(50, "neighbours that vote for a customer")
    approximate: bool = _setting(
        False, "search the whole base through an index, not exactly"
    )
    recall: float = _setting(
        0.95,
        "share of the true neighbours that the approximate search is tuned to find",
    )
    clusters: int = _setting(6, "number of k-means clusters")
    knn_weight: float = _setting(0.70, "weight of the neighbour vote in the blend")
    cluster_weight: float = _setting(
        0.30, "weight of the cluster's holding rate in the blend"
    )
    max_levels: int = _setting(
        40, "most distinct values of a text column that is one-hot encoded"
    )
    own_columns: bool = _setting(
        False, "describe customers by every delivered column, declared or not"
    )
    exclude: tuple[str, ...] = _setting((), "columns that own_columns is to leave out")
    outlier_method: str = _setting(
        "iqr", "how outliers are capped: iqr, quantile or none"
    )
    lower_quantile: float = _setting(0.01, "lower cap of the quantile method")
    upper_quantile: float = _setting(0.99, "upper cap of the quantile method")
    reference_limit: int = _setting(
        10_000, "most customers of a cluster among whom neighbours are sought"
    )
    projection_sample: int = _setting(3_000, "customers on the principal-component map")

    def __post_init__(self):
        object.__setattr__(self, "exclude", tuple(self.exclude))
        for name in (
            "top_n",
            "neighbors",
            "clusters",
            "max_levels",
            "reference_limit",
            "projection_sample",
        ):
            if getattr(self, name) < 1:
                raise ValueError(f"{name} must be at least 1")
        if self.seed < 0:
            raise ValueError("seed must not be negative")
        if not 0 < self.recall < 1:
            raise ValueError("recall must lie between 0 and 1")
        if not re.fullmatch(MONTH_PATTERN, self.feature_month) or not re.fullmatch(
            f"({MONTH_PATTERN})?", self.snapshot_month
        ):
            raise ValueError("a month must be given as YYYY-MM")
        if not 0 < self.test_share < 1:
            raise ValueError("test_share must lie between 0 and 1")
        if self.outlier_method not in OUTLIER_METHODS:
            raise ValueError(
                f"outlier_method must be one of {', '.join(OUTLIER_METHODS)}"
            )
        if not 0 <= self.lower_quantile <= self.upper_quantile <= 1:
            raise ValueError(
                "the quantile caps must be ordered and lie between 0 and 1"
            )

    @property
    def blend_weights(self) -> tuple[float, float]:
        """The k-NN and cluster weights normalized to sum to 1, or the defaults if their sum is not positive."""
        total = self.knn_weight + self.cluster_weight
        if total <= 0:
            return DEFAULTS.blend_weights
        return self.knn_weight / total, self.cluster_weight / total


DEFAULTS = Settings()
