"""Convert compact customer vectors to MLlib format and aggregate array-valued statistics over them."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from offerloom.functions.sql import named, select_columns, struct_of
from offerloom.operators.kernels import Block, VectorLayout
from offerloom.operators.vectors import FeatureSet
from offerloom.sources.table_folder import TableFolder


@dataclass(frozen=True)
class FeatureTable:
    """Vectors written once to shared storage and exposed in compact form and as sparse MLlib ``features``."""

    vectors: DataFrame
    features: DataFrame

    @classmethod
    def save(cls, vectors: DataFrame, features: FeatureSet) -> "FeatureTable":
        """Write the vectors to Parquet. MLlib vectors are stored as plain structs, so no Python UDF is needed."""
        spark = vectors.sparkSession
        num_numeric = len(features.number_columns)
        num_categorical = len(features.levels)
        matrix = features.sparse_matrix(vectors, "holdings")
        sparse_fields = {
            "type": "0Y",
            "size": str(features.layout.width),
            "indices": "places",
            "values": "values",
        }
        folder = TableFolder.at(spark, None, "vectors")
        saved_vectors = folder.write(
            "vectors",
            select_columns(
                matrix, "customer_id", "holdings", features=struct_of(sparse_fields)
            ),
        )
        compact_exprs = {
            "numbers": f"slice(features.values, 1, {num_numeric})",
            "levels": f"slice(features.indices, {num_numeric + 1}, {num_categorical})",
        }
        mllib_schema = StructType([StructField("features", VectorUDT())])
        return cls(
            select_columns(saved_vectors, "customer_id", "holdings", **compact_exprs),
            spark.read.schema(mllib_schema)
            .parquet(folder.path_of("vectors"))
            .toDF("features"),
        )


def sum_over_vectors(
    vectors: DataFrame,
    layout: VectorLayout,
    statistic_fn: Callable[[np.ndarray], np.ndarray],
    length: int,
) -> np.ndarray:
    """Sum the fixed-length output of ``statistic_fn`` over all dense vector batches, per partition and then globally."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(length)
        for batch in batches:
            sums += statistic_fn(Block.of(batch, layout).dense())
        nonzero_indices = np.flatnonzero(sums)
        yield pa.record_batch(
            {"place": nonzero_indices, "amount": sums[nonzero_indices]}
        )

    partial_sums = vectors.select("numbers", "levels").mapInArrow(
        sum_partition, "place bigint, amount double"
    )
    totals = partial_sums.groupBy("place").agg(*named(amount="sum(amount)")).toArrow()
    result = np.zeros(length)
    result[totals["place"].to_numpy()] = totals["amount"].to_numpy()
    return result
