"""Embeddings on an integer grid, where sums and comparisons are exact whatever the order of the rows."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, size

ROWS_PER_BATCH = 4_096


@dataclass(frozen=True)
class Grid:
    """Vectors of ``width`` components, each turned into ``floor(scale * x)``.

    An ``embedding`` has no place on the grid if it is null, empty or of another width, or holds a component that is
    null, not finite, or so large that a squared distance could overflow 64 bits.
    """

    scale: int
    width: int

    @classmethod
    def of(cls, embeddings: DataFrame, scale: int) -> "Grid":
        """The grid of the commonest width among the finite vectors, the smaller of equals; 0 if there is none."""
        widths = (
            embeddings.filter(_all_within_bounds("double('inf')"))
            .groupBy(size("embedding").alias("width"))
            .count()
        )
        commonest = widths.orderBy(desc("count"), "width").first()
        return cls(scale, commonest.width if commonest else 0)

    def usable(self, embeddings: DataFrame) -> DataFrame:
        limit = (math.isqrt(2**61 // max(self.width, 1)) - 2) / self.scale
        return embeddings.filter(
            f"size(embedding) = {self.width} AND {_all_within_bounds(f'{limit!r}D')}"
        )

    def points(self, embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Usable vectors as the rows of an integer matrix."""
        return np.floor(
            as_matrix(embeddings, self.width).astype(np.float64) * self.scale
        ).astype(np.int64)

    def total(
        self, usable: DataFrame, statistic: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Add up an array of fixed shape over all points: within each partition, then by shuffle."""
        zero = statistic(np.empty((0, self.width), np.int64))

        def partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            parts = (
                batch[at : at + ROWS_PER_BATCH]
                for batch in batches
                for at in range(0, len(batch), ROWS_PER_BATCH)
            )
            sums = sum(
                (statistic(self.points(part["embedding"])) for part in parts), zero
            ).ravel()
            filled = np.flatnonzero(sums)
            yield pa.record_batch({"place": filled, "amount": sums[filled]})

        schema = (
            f"place bigint, amount {'bigint' if zero.dtype == np.int64 else 'double'}"
        )
        partials = usable.select("embedding").mapInArrow(partial_sums, schema)
        totals = (
            partials.groupBy("place").agg(F.sum("amount").alias("amount")).toArrow()
        )
        result = zero.copy()
        result.flat[totals["place"].to_numpy()] = totals["amount"].to_numpy()
        return result


def as_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy().reshape(len(lists), width)


def _all_within_bounds(limit: str) -> str:
    # NaN is greater than every number, and looking for an absent value gives null exactly if the array holds one.
    has_no_null = "array_contains(embedding, float('nan')) IS NOT NULL"
    return f"array_max(embedding) < {limit} AND array_min(embedding) > -{limit} AND {has_no_null}"
