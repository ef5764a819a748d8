"""Parts of a raw input, each a group of files with the same headers."""

import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast
from pyspark.sql.types import DataType, IntegralType, NullType, NumericType

from offerloom.functions.sql import with_columns, literal, quoted
from offerloom.operators.lookup import BROADCAST_BYTES
from offerloom.operators.reshape import union_all
from offerloom.runtime import create_small_table

ROWS_PER_FILE = 2**36

_SCHEME_PATTERN = "^[^/]*/+"


@dataclass(frozen=True)
class Part:
    """A file group. ``placed`` returns ``table`` with positional names, plus ``file`` and 0-based row index ``place``."""

    table: DataFrame
    files: Callable[[], list[str]]
    placed: Callable[[], DataFrame]

    def numbered(self, parts: Sequence["Part"]) -> DataFrame:
        """Return ``placed()`` with a ``row_no`` ordered by file path across all ``parts``, then by row index."""
        df = self.placed()
        paths = sorted(
            re.sub(_SCHEME_PATTERN, "", path) for part in parts for path in part.files()
        )
        if len(paths) == 1:
            return with_columns(df, row_no="place")
        file_ranks_df = create_small_table(
            df.sparkSession,
            {"file": paths, "rank": range(len(paths))},
            "file string, rank bigint",
        )
        if sum(len(path) + 32 for path in paths) <= BROADCAST_BYTES:
            file_ranks_df = broadcast(file_ranks_df)
        ranked_df = with_columns(
            df, file=f"regexp_replace(file, {literal(_SCHEME_PATTERN)}, '')"
        ).join(file_ranks_df, "file", "left")
        return with_columns(ranked_df, row_no=f"rank * {ROWS_PER_FILE} + place")


def positional_names(count: int) -> list[str]:
    """Return placeholder column names, since source headers may contain any character or collide with other names."""
    return [f"column_{position}" for position in range(count)]


def with_file_metadata(scan: DataFrame) -> DataFrame:
    """Rename a file scan's columns by position and add Spark's ``_metadata`` column as ``origin``."""
    return scan.select("*", scan.metadataColumn("_metadata")).toDF(
        *positional_names(len(scan.columns)), "origin"
    )


def escape_glob_paths(urls: Iterable[str]) -> list[str]:
    """Decode file URLs reported by Spark and escape glob characters, so that readers treat them as literal paths."""
    return [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(url)) for url in urls]


def union_schema_versions(dfs: Sequence[DataFrame]) -> tuple[DataFrame, set[str]]:
    """Union DataFrames by case-insensitive column name. Return the result and the columns widened to string.

    Each column keeps the casing of its first occurrence. When types conflict, integers widen to ``bigint``, other
    numeric types to ``double``, and anything else to ``string``.
    """
    canonical_names, types_by_column = {}, {}
    for field in (field for df in dfs for field in df.schema):
        types_by_column.setdefault(
            canonical_names.setdefault(field.name.lower(), field.name), set()
        ).add(field.dataType)
    widened_types = {
        name: _common_type(dtypes - {NullType()})
        for name, dtypes in types_by_column.items()
        if len(dtypes) > 1
    }

    def align_schema(df: DataFrame) -> DataFrame:
        df = df.toDF(*(canonical_names[name.lower()] for name in df.columns))
        return with_columns(
            df,
            {
                name: f"{widened_types[name]}({quoted(name)})"
                for name in df.columns
                if name in widened_types
            },
        )

    return union_all(map(align_schema, dfs)), {
        name for name, dtype in widened_types.items() if dtype == "string"
    }


def _common_type(dtypes: set[DataType]) -> str:
    base_types = {"bigint": IntegralType, "double": NumericType, "string": DataType}
    return next(
        name
        for name, base_type in base_types.items()
        if all(isinstance(dtype, base_type) for dtype in dtypes)
    )
