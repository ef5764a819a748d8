"""Load the raw input tables from a folder."""

import copy
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from offerloom.errors import MissingColumnError, MissingTableError
from offerloom.functions.sql import with_columns, literal, create_empty_df
from offerloom.runtime import run_concurrently
from offerloom.sources import files, prepared
from offerloom.sources.conform import conform, infer_numeric_columns
from offerloom.sources.delivered_csv import read_as_text
from offerloom.sources.parquet_files import scan_to_part, read_schema_versions
from offerloom.sources.parts import Part, union_schema_versions
from offerloom.sources.schemas import REQUIRED_COLUMNS, get_declared_schema


@dataclass(frozen=True)
class LoadedInput:
    """A loaded input and its metadata. ``table`` has the declared columns, followed by any extra source columns.

    ``untyped_columns`` holds the lowercase names of extra columns that fell back to string because their type is
    unknown or differs between files.
    """

    path: str
    table: DataFrame
    column_count: int
    absent_columns: set[str]
    is_as_declared: bool
    untyped_columns: set[str]
    is_prepared: bool = False


class Inputs:
    """Reads ``<name>.parquet`` or ``<name>.csv`` (a file or a folder) using the table's declared schema.

    ``paths`` overrides the location of individual inputs. ``text_ids`` reads identifiers as strings, for sources with
    non-numeric IDs. With ``dataset_folders``, a table may also be split into one file per dataset, each in a subfolder.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        paths: dict[str, str] | None = None,
        text_ids: bool = False,
        dataset_folders: bool = False,
    ):
        self.spark = spark
        self.folder = folder
        self._paths = paths or {}
        self._text_ids = text_ids
        self._dataset_folders = dataset_folders
        self._deliveries: dict[str, LoadedInput | None] = {}

    def with_tables(self, tables: Mapping[str, DataFrame]) -> "Inputs":
        """Return a copy with the DataFrames of some existing inputs replaced, e.g. filtered to one dataset."""
        inputs_copy = copy.copy(self)
        overrides = {
            name: replace(self.delivery(name), table=tables[name], is_as_declared=False)
            for name in tables
        }
        inputs_copy._deliveries = self._deliveries | overrides
        return inputs_copy

    def open(self, *names: str) -> "Inputs":
        """Load several inputs concurrently, so that their file listings and header reads overlap."""
        run_concurrently(
            self.spark,
            [
                partial(self.delivery, name)
                for name in set(names) - set(self._deliveries)
            ],
        )
        return self

    def delivery(self, name: str) -> LoadedInput | None:
        if name not in self._deliveries:
            self._deliveries[name] = self._find(name)
        return self._deliveries[name]

    def has(self, name: str, columns: Iterable[str] | None = None) -> bool:
        """Return whether the input exists and has ``columns`` (default: its required columns)."""
        return self.delivery(name) is not None and not self._lacking(name, columns)

    def table(self, name: str, columns: Iterable[str] | None = None) -> DataFrame:
        """Return an input, raising if it or any of ``columns`` (default: its required columns) is missing."""
        loaded = self.delivery(name)
        if loaded is None:
            raise MissingTableError(
                f"input {name} is missing from {self._paths.get(name, self.folder)}"
            )
        if missing_columns := self._lacking(name, columns):
            raise MissingColumnError(
                f"{loaded.path} lacks {', '.join(missing_columns)}"
            )
        return (
            loaded.table
            if loaded.is_as_declared
            else loaded.table.select(*self.schema(name))
        )

    def as_delivered(
        self, name: str, columns: Iterable[str] | None = None
    ) -> DataFrame:
        """Like ``optional``, but keep undeclared source columns and drop optional columns missing from the source.

        An undeclared column that comes from CSV or has mixed types across files is cast if all its values are numeric.
        """
        if not self.has(name, columns):
            return self.optional(name, columns).select(
                "row_no", *REQUIRED_COLUMNS[name]
            )
        loaded = self.delivery(name)
        df = loaded.table.drop(*loaded.absent_columns - set(REQUIRED_COLUMNS[name]))
        untyped_columns = [
            column for column in df.columns if column.lower() in loaded.untyped_columns
        ]
        return infer_numeric_columns(df, untyped_columns)

    def optional(self, name: str, columns: Iterable[str] | None = None) -> DataFrame:
        """Return an optional input, or an empty DataFrame if the input or any of the columns is missing."""
        return (
            self.table(name, columns)
            if self.has(name, columns)
            else create_empty_df(self.spark, self.schema(name))
        )

    def parts(self, name: str) -> list[Part]:
        """Return an input's unconformed parts, one per schema version, or an empty list if the input is missing."""
        return [
            part
            for path in self._locate(name).values()
            for part in self._versions(name, path)
        ]

    def schema(self, name: str) -> dict[str, str]:
        return get_declared_schema(name, self._text_ids)

    def _lacking(self, name: str, columns: Iterable[str] | None) -> list[str]:
        absent = self.delivery(name).absent_columns
        return [
            column
            for column in (REQUIRED_COLUMNS[name] if columns is None else columns)
            if column in absent
        ]

    def _locate(self, name: str) -> dict[str | None, str]:
        """Resolve an input to ``{None: path}``, falling back to its paths keyed by dataset subfolder."""
        if name in self._paths:
            return (
                {None: self._paths[name]}
                if files.exists(self.spark, self._paths[name])
                else {}
            )
        if path := self._path_in(self.folder, name):
            return {None: path}
        folders = (
            files.entries(self.spark, self.folder) if self._dataset_folders else []
        )
        return {
            folder: path
            for folder in folders
            if (path := self._path_in(f"{self.folder}/{folder}", name))
        }

    def _path_in(self, folder: str, name: str) -> str | None:
        paths = (
            files.child_path(folder, f"{name}.{suffix}")
            for suffix in ("parquet", "csv")
        )
        return next((path for path in paths if files.exists(self.spark, path)), None)

    def _find(self, name: str) -> LoadedInput | None:
        """Locate and load an input. Tables in subfolders are unioned, with ``dataset`` set to the subfolder name."""
        by_folder = {
            folder: self._read(name, path)
            for folder, path in self._locate(name).items()
        }
        if not by_folder or None in by_folder:
            return by_folder.get(None)
        parts = [
            replace(part, table=with_columns(part.table, dataset=literal(folder)))
            for folder, part in by_folder.items()
        ]
        combined = _combine_parts(f"{self.folder}/*/{name}", parts)
        return replace(combined, absent_columns=combined.absent_columns - {"dataset"})

    def _versions(self, name: str, path: str) -> list[Part]:
        if prepared.is_prepared(self.spark, path):
            return [scan_to_part(prepared.read_prepared(self.spark, path))]
        return (
            read_as_text(self.spark, path)
            if _is_csv(path)
            else read_schema_versions(self.spark, path, self.schema(name))
        )

    def _read(self, name: str, path: str) -> LoadedInput:
        declared_schema = self.schema(name)
        versions = self._versions(name, path)
        is_csv = _is_csv(path)
        is_prepared = prepared.is_prepared(self.spark, path)
        parts = []
        for version in versions:
            df, absent = conform(version, declared_schema, versions)
            is_as_declared = df is version.table and not is_csv and not is_prepared
            untyped_columns = {
                column.lower()
                for column in df.columns
                if is_csv and column not in declared_schema
            }
            column_count = len(version.table.columns)
            parts.append(
                LoadedInput(
                    path,
                    df,
                    column_count,
                    absent,
                    is_as_declared,
                    untyped_columns,
                    is_prepared,
                )
            )
        if len(parts) == 1:
            return parts[0]
        combined = _combine_parts(path, parts)
        partially_absent = (
            set.union(*(part.absent_columns for part in parts))
            - combined.absent_columns
        )
        if missing_columns := [
            column for column in REQUIRED_COLUMNS[name] if column in partially_absent
        ]:
            raise MissingColumnError(
                f"some files of {path} lack {', '.join(missing_columns)}"
            )
        return combined


def _is_csv(path: str) -> bool:
    return path.rstrip("/").endswith(".csv")


def _combine_parts(path: str, parts: list[LoadedInput]) -> LoadedInput:
    df, mixed_type_columns = union_schema_versions([part.table for part in parts])
    max_column_count = max(part.column_count for part in parts)
    absent = set.intersection(*(part.absent_columns for part in parts))
    untyped_columns = {column.lower() for column in mixed_type_columns}.union(
        *(part.untyped_columns for part in parts)
    )
    return LoadedInput(
        path,
        df,
        max_column_count,
        absent,
        is_as_declared=False,
        untyped_columns=untyped_columns,
    )
