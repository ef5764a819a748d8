"""A Parquet table with one row per key and atomic upserts."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from offerloom.errors import MissingTableError
from offerloom.functions.sql import with_columns
from offerloom.operators.lookup import SkewAwareLookup
from offerloom.operators.reshape import get_first_per_key
from offerloom.runtime import materialize
from offerloom.sources import files
from offerloom.sources.table_folder import write_parquet

CHANGES_PER_SNAPSHOT = 20


@dataclass(frozen=True)
class _Load:
    folder: str
    number: int
    is_snapshot: bool
    label: str


class KeyedTable:
    """A merge-on-read table: each load appends a folder of changed rows, and reads return the latest row per key.

    Write cost scales with the change set rather than the table. A load is committed only once its folder is
    complete, so an interrupted write leaves the previous state readable. Periodically a load writes a full
    snapshot instead, which bounds the number of folders to read; earlier folders may then be expired. Concurrent
    writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: list[str],
        snapshot_every: int = CHANGES_PER_SNAPSHOT,
    ):
        self.spark = spark
        self.path = path
        self.keys = keys
        self._snapshot_every = snapshot_every
        self._schema = None

    def last_label(self) -> str | None:
        """Return the label of the latest committed load, or None if the table was never loaded."""
        loads = self._current_loads()
        return loads[-1].label if loads else None

    def exists(self) -> bool:
        return self.last_label() is not None

    def read(self, key_filter: SkewAwareLookup | None = None) -> DataFrame:
        """Read the table, optionally limited to rows matching ``key_filter`` on some or all key columns."""
        return self._latest(self._current_loads(), key_filter)

    def upsert(self, df: DataFrame, label: str) -> None:
        """Insert rows with new keys and replace rows with existing keys. Keys must be unique in ``df``."""
        loads = self._current_loads()
        is_snapshot_due = len(loads) > self._snapshot_every
        if is_snapshot_due:
            df = materialize(df)
            df = self._latest(loads).join(df, self.keys, "left_anti").unionByName(df)
        self._append(loads, df, label, is_snapshot=is_snapshot_due or not loads)

    def merge(
        self, df: DataFrame, combine: Callable[[DataFrame], DataFrame], label: str
    ) -> None:
        """Union ``df`` with the stored rows for its keys, reduce to one row per key with ``combine``, and upsert."""
        if self.exists():
            incoming = SkewAwareLookup(df, self.keys)
            df = combine(incoming.table.unionByName(self.read(incoming)))
        self.upsert(df, label)

    def replace(self, df: DataFrame, label: str) -> None:
        """Replace the table's contents with ``df``."""
        self._append(self._current_loads(), df, label, is_snapshot=True)

    def _append(
        self, loads: list[_Load], df: DataFrame, label: str, is_snapshot: bool
    ) -> None:
        load_no = loads[-1].number + 1 if loads else 0
        # The random token keeps a retry from colliding with the partial output of a failed attempt.
        name = f"{load_no:010d}.{'snapshot' if is_snapshot else 'changes'}.{uuid.uuid4().hex[:8]}.{label}"
        versioned_df = with_columns(df, load_no=f"{load_no}L")
        write_parquet(versioned_df, files.child_path(self.path, name))
        self._schema = versioned_df.schema

    def _current_loads(self) -> list[_Load]:
        """Return the latest committed snapshot and the committed loads after it, oldest first."""
        loads = []
        for name in reversed(files.entries(self.spark, self.path)):
            folder = f"{self.path}/{name}"
            if files.is_complete(self.spark, folder):
                load_no, load_type, _, label = name.split(".", 3)
                loads.append(
                    _Load(folder, int(load_no), load_type == "snapshot", label)
                )
                if loads[-1].is_snapshot:
                    break
        return loads[::-1]

    def _latest(
        self, loads: list[_Load], key_filter: SkewAwareLookup | None = None
    ) -> DataFrame:
        if not loads:
            raise MissingTableError(f"nothing has been loaded into {self.path}")
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        versioned_df = reader.parquet(*(load.folder for load in loads))
        if key_filter is not None:
            versioned_df = key_filter.restrict(versioned_df)
        if len(loads) > 1:
            versioned_df = get_first_per_key(
                versioned_df, self.keys, order="load_no DESC"
            )
        return versioned_df.drop("load_no")
