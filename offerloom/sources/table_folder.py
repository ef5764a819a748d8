"""A folder of named Parquet tables, used to pass results between pipeline stages."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from offerloom.errors import MissingColumnError, MissingTableError
from offerloom.runtime import background, run_concurrently, new_scratch_dir
from offerloom.sources import files

# A DataFrame, or a function that builds one, so that construction can also run in the background.
DeferredTable = DataFrame | Callable[[], DataFrame]
SaveFn = Callable[[str, DeferredTable], Future]


def write_parquet(df: DataFrame, path: str, **options) -> None:
    """Write Parquet with a ``_SUCCESS`` marker regardless of cluster defaults, so partial writes can be detected."""
    options["mapreduce.fileoutputcommitter.marksuccessfuljobs"] = "true"
    df.write.options(**options).mode(
        files.resolve_write_mode(df.sparkSession, path, ".parquet")
    ).parquet(path)


class TableFolder:
    """Reads and writes tables by name. A write overwrites that table and leaves the rest of the folder untouched."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @classmethod
    def at(cls, spark: SparkSession, path: str | None, purpose: str) -> "TableFolder":
        """Return the folder at ``path``, or a new folder in the shared scratch space if no path is given."""
        return cls(spark, path or new_scratch_dir(spark, purpose))

    def subfolder(self, name: str) -> "TableFolder":
        return TableFolder(self.spark, self.path_of(name))

    def path_of(self, name: str) -> str:
        return files.child_path(self.path, name)

    def has(self, name: str) -> bool:
        return files.is_complete(self.spark, self.path_of(name))

    def names(self) -> list[str]:
        return [name for name in files.entries(self.spark, self.path) if self.has(name)]

    def read(self, name: str, required_columns: Iterable[str] = ()) -> DataFrame:
        """Read a saved table, raising if it is missing, incomplete or lacks a required column."""
        if not self.has(name):
            raise MissingTableError(
                f"table {name} is missing from {self.path}; run the stage that writes it"
            )
        df = self.spark.read.parquet(self.path_of(name))
        if missing_columns := [
            column for column in required_columns if column not in df.columns
        ]:
            raise MissingColumnError(
                f"{self.path_of(name)} lacks {', '.join(missing_columns)}"
            )
        return df

    def read_all(self, *names: str) -> list[DataFrame]:
        return run_concurrently(
            self.spark, [partial(self.read, name) for name in names]
        )

    def write(self, name: str, table: DeferredTable) -> DataFrame:
        """Write a table and read it back, so that downstream steps don't recompute it."""
        table = table if isinstance(table, DataFrame) else table()
        write_parquet(table, self.path_of(name))
        return self.spark.read.schema(table.schema).parquet(self.path_of(name))

    def write_once(self, name: str, table: DeferredTable) -> DataFrame:
        """Like ``write``, but return the existing table if it has already been written."""
        return self.read(name) if self.has(name) else self.write(name, table)

    @contextmanager
    def saving(self) -> Iterator[SaveFn]:
        """Yield ``save(name, table)``, which runs ``write`` in the background. Pending writes are awaited on exit."""
        with background(self.spark) as submit:
            yield partial(submit, self.write)

    def write_all(self, tables: Mapping[str, DeferredTable]) -> dict[str, DataFrame]:
        """Write independent tables concurrently."""
        return dict(
            zip(
                tables,
                run_concurrently(
                    self.spark,
                    [partial(self.write, *entry) for entry in tables.items()],
                ),
            )
        )
