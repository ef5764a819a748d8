"""A customer segmentation model that can be saved and applied to other customers or months without refitting."""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from offerloom.functions.sql import with_columns
from offerloom.operators.feature_groups import CATEGORICAL
from offerloom.operators.kmeans import with_nearest_centroid
from offerloom.operators.vectors import FeatureSet, Scaling
from offerloom.presets import GROUP_WEIGHTS
from offerloom.runtime import create_small_table
from offerloom.sources.schemas import to_ddl

_COLUMNS = {
    "place": "int",
    **dict.fromkeys(("column_name", "feature_group", "level"), "string"),
    **dict.fromkeys(
        ("median", "lower_cap", "upper_cap", "mean", "deviation"), "double"
    ),
    "centres": "array<double>",
}


@dataclass(frozen=True)
class SegmentModel:
    """The feature set, the scaling parameters of each numeric feature, and the centroid of each segment."""

    features: FeatureSet
    scalings: list[Scaling]
    centres: np.ndarray

    def place(self, customers_df: DataFrame) -> DataFrame:
        """Assign each customer a ``cluster_id`` and ``squared_distance``. Unseen categories are encoded as all zeros."""
        scaled_features = self.features.scaled_numbers(self.scalings)
        vectors_df = with_columns(
            customers_df, numbers=scaled_features, levels=self.features.level_places
        )
        assigned_df = with_nearest_centroid(
            vectors_df, self.features.layout, self.centres, self.centres
        )
        return assigned_df.select("customer_id", "cluster_id", "squared_distance")

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Serialize to one row per vector dimension, so the model is saved atomically. Deviation 0 marks a constant."""
        groups, rows = self.features.groups, []
        for name, scaling in zip(self.features.number_columns, self.scalings):
            stddev = (
                scaling.factor
                and math.sqrt(GROUP_WEIGHTS[groups[name]]) / scaling.factor
            )
            rows.append(
                (
                    name,
                    groups[name],
                    None,
                    scaling.fill,
                    scaling.low,
                    scaling.high,
                    scaling.mean,
                    stddev,
                )
            )
        for name, levels in self.features.levels.items():
            rows += [(name, CATEGORICAL, level, *[None] * 5) for level in levels]
        columns = [range(len(rows)), *zip(*rows), self.centres.T.tolist()]
        return create_small_table(
            spark, dict(zip(_COLUMNS, map(list, columns))), to_ddl(_COLUMNS)
        )

    @classmethod
    def from_table(cls, model_df: DataFrame) -> "SegmentModel":
        rows = sorted(model_df.collect(), key=lambda row: row.place)
        levels = {}
        scalings = []
        for row in rows:
            if row.feature_group == CATEGORICAL:
                levels.setdefault(row.column_name, []).append(row.level)
            else:
                factor = (
                    row.deviation
                    and math.sqrt(GROUP_WEIGHTS[row.feature_group]) / row.deviation
                )
                scalings.append(
                    Scaling(factor, row.mean, row.median, row.lower_cap, row.upper_cap)
                )
        features = FeatureSet(
            {row.column_name: row.feature_group for row in rows}, levels
        )
        return cls(features, scalings, np.array([row.centres for row in rows]).T)
