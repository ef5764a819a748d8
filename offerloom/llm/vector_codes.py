"""Compress embeddings to one byte per subvector using product quantisation (Jégou, Douze and Schmid, 2011).

A vector is split into equal-length subvectors, and each is replaced by the index of the nearest centroid in its
codebook, found with Orchard's algorithm. The codebooks are trained on all vectors in integer arithmetic, so they don't
depend on the partitioning. Only partial sums are shuffled, never the vectors.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, asc_nulls_last

from offerloom.llm.integer_vectors import ROWS_PER_BATCH, Grid
from offerloom.llm.orchard import NeighborLists
from offerloom.runtime import create_small_table

BYTE_VALUES = 256


@dataclass(frozen=True)
class QuantizationConfig:
    """Product quantisation settings.

    Components are quantised to ``floor(scale * x)``. Each of the ``parts`` codebooks has ``entries`` centroids, trained
    for ``rounds`` k-means iterations.
    """

    scale: int = 1_024
    parts: int = 4
    entries: int = BYTE_VALUES
    rounds: int = 4

    def __post_init__(self):
        if (
            self.scale < 1
            or self.parts < 1
            or self.rounds < 0
            or not 1 <= self.entries <= BYTE_VALUES
        ):
            raise ValueError(
                f"scale and parts must be positive, rounds not negative, and entries 1 to {BYTE_VALUES}"
            )


@dataclass(frozen=True)
class Codebooks:
    """Product quantisation codebooks. ``entries[part, index]`` is a subvector centroid in ``grid`` coordinates."""

    grid: Grid
    entries: np.ndarray

    def encode(self, embeddings: DataFrame) -> DataFrame:
        """Return the rows representable on the grid, with their binary ``code`` and squared ``error`` in grid units.

        Ties go to the lowest centroid index. Duplicate rows and rows with a null id are encoded like any other.
        """

        @arrow_udf("code binary, error bigint")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            neighbor_lists = [
                NeighborLists.of(centroids)
                for centroids in self.entries
                if len(centroids)
            ]
            for batch in batches:
                starts = range(0, max(len(batch), 1), ROWS_PER_BATCH)
                yield pa.concat_arrays(
                    [
                        self._coded(
                            batch[start : start + ROWS_PER_BATCH], neighbor_lists
                        )
                        for start in starts
                    ]
                )

        encoded = encode("embedding")
        return self.grid.usable(embeddings).withColumns(
            {name: encoded[name] for name in ("code", "error")}
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Add ``decoded``, the midpoint of the grid cell that each ``code`` represents. Null codes decode to null."""

        @arrow_udf("array<double>")
        def decode(codes: pa.Array) -> pa.Array:
            subvector_count = len(self.entries)
            dim = self.grid.width
            centroid_indices = np.frombuffer(
                b"".join(codes.fill_null(bytes(subvector_count)).to_pylist()), np.uint8
            ).reshape(-1, subvector_count)
            points = np.hstack(
                [
                    centroids[indices]
                    for centroids, indices in zip(self.entries, centroid_indices.T)
                ]
            )[:, :dim]
            offsets = np.arange(len(codes) + 1, dtype=np.int32) * dim
            return pa.ListArray.from_arrays(
                offsets, (points.ravel() + 0.5) / self.grid.scale, mask=codes.is_null()
            )

        return encoded_df.withColumn("decoded", decode("code"))

    @property
    def digest(self) -> str:
        """SHA-256 of all components, ordered by part, entry and position. Codes are comparable only if it matches."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()

    def _coded(
        self, embeddings: pa.Array, neighbor_lists: list[NeighborLists]
    ) -> pa.Array:
        assignments = [
            search_index.nearest(subvectors)
            for search_index, subvectors in zip(
                neighbor_lists,
                _split_subvectors(self.grid.points(embeddings), len(neighbor_lists)),
            )
        ]
        codes = np.column_stack([nearest.entry for nearest in assignments]).astype(
            np.uint8
        )
        columns = [
            pa.array(map(bytes, codes), pa.binary()),
            sum(nearest.distance for nearest in assignments),
        ]
        return pa.StructArray.from_arrays(columns, ["code", "error"])

    def _refined(self, valid_df: DataFrame) -> "Codebooks":
        """Run one k-means iteration using floored cluster means. Centroids of empty clusters are left unchanged."""
        neighbor_lists = [NeighborLists.of(centroids) for centroids in self.entries]
        subvector_count, centroid_count, subvector_dim = self.entries.shape

        def compute_sums_and_counts(points: np.ndarray) -> np.ndarray:
            totals = np.zeros(
                (subvector_count, centroid_count, subvector_dim + 1), np.int64
            )
            for codebook_totals, search_index, subvectors in zip(
                totals, neighbor_lists, _split_subvectors(points, subvector_count)
            ):
                np.add.at(
                    codebook_totals,
                    search_index.nearest(subvectors).entry,
                    np.column_stack([subvectors, np.ones(len(subvectors), np.int64)]),
                )
            return totals

        sums, counts = np.split(
            self.grid.total(valid_df, compute_sums_and_counts), [subvector_dim], axis=2
        )
        return replace(
            self,
            entries=np.where(counts > 0, sums // np.maximum(counts, 1), self.entries),
        )


def fit_codebooks(
    embeddings: DataFrame, config: QuantizationConfig = QuantizationConfig()
) -> Codebooks:
    """Train codebooks on every row representable on the :class:`Grid`, including duplicates.

    Centroids are initialised from the vectors with the smallest ``vec_id``, nulls last, with ties broken by value. With
    fewer rows than centroids the codebooks are smaller, and with no rows they are empty. Vectors are zero-padded if
    their dimension is not divisible by the number of subvectors.
    """
    grid = Grid.of(embeddings, config.scale)
    valid_df = grid.usable(embeddings.select("vec_id", "embedding"))
    initial_vectors = (
        valid_df.orderBy(asc_nulls_last("vec_id"), "embedding")
        .limit(config.entries)
        .toArrow()
    )
    codebooks = Codebooks(
        grid,
        np.array(
            _split_subvectors(grid.points(initial_vectors["embedding"]), config.parts)
        ),
    )
    for _ in range(config.rounds if len(initial_vectors) else 0):
        codebooks = codebooks._refined(valid_df)
    return codebooks


def codebooks_to_df(spark: SparkSession, codebooks: Codebooks) -> DataFrame:
    """Return a DataFrame with one row per codebook, to be saved alongside the codes."""
    codebook_count = len(codebooks.entries)
    columns = {
        "part": range(codebook_count),
        "scale": [codebooks.grid.scale] * codebook_count,
        "width": [codebooks.grid.width] * codebook_count,
        "entries": pa.array(codebooks.entries.tolist(), pa.list_(pa.list_(pa.int64()))),
    }
    return create_small_table(
        spark,
        columns,
        "part int, scale bigint, width int, entries array<array<bigint>>",
    )


def read_codebooks(codebooks_df: DataFrame) -> Codebooks:
    rows = codebooks_df.orderBy("part").collect()
    return Codebooks(
        Grid(rows[0].scale, rows[0].width),
        np.array([row.entries for row in rows], np.int64),
    )


def _split_subvectors(points: np.ndarray, subvector_count: int) -> list[np.ndarray]:
    padded = np.pad(points, ((0, 0), (0, -points.shape[1] % subvector_count)))
    return [
        np.ascontiguousarray(subvectors)
        for subvectors in np.hsplit(padded, subvector_count)
    ]
