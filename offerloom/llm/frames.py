"""DataFrame helpers shared by the corpus operators. None of them runs Python on the executors."""

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, count, expr

from offerloom.functions.sql import with_columns, named, select_columns, quoted
from offerloom.operators.lookup import BROADCAST_BYTES, SkewAwareLookup
from offerloom.runtime import new_scratch_dir

# Without this setting, the shuffle files of a finished query remain until its plan is garbage-collected.
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# A join key with more rows than this is salted across several tasks.
ROWS_PER_SLICE = 200_000


class Workspace:
    """A temporary directory in shared scratch storage for intermediate tables that are read more than once.

    The directory is deleted when the ``with`` block exits, so a result that outlives the block must be materialized.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self._folder = new_scratch_dir(spark, purpose)
        self._tables = 0

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *exc_info) -> None:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self._folder)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

    def save(self, table: DataFrame) -> DataFrame:
        """Checkpoint a table to Parquet to truncate lineage, enable column pruning and give the planner its size."""
        self._tables += 1
        path = f"{self._folder}/{self._tables}"
        previous_setting = self.spark.conf.get(SHUFFLE_CLEANUP_CONF)
        self.spark.conf.set(SHUFFLE_CLEANUP_CONF, True)
        try:
            table.write.parquet(path)
        finally:
            self.spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_setting)
        return self.spark.read.schema(table.schema).parquet(path)


def restore_input_columns(rows: DataFrame, **result_exprs: str) -> DataFrame:
    """Unpack the input columns from the ``whole`` struct, then replace or append the columns in ``result_exprs``."""
    input_cols = rows.schema["whole"].dataType.names
    input_exprs = {
        name.lower() if name.lower() in result_exprs else name: f"whole.{quoted(name)}"
        for name in input_cols
    }
    return select_columns(rows, **input_exprs | result_exprs)


def fits_broadcast(table: DataFrame, row_bytes_expr: str) -> bool:
    """Return whether a saved table is within the broadcast limit, using ``row_bytes_expr`` as the size of each row."""
    return (
        table.selectExpr(f"sum(bigint({row_bytes_expr}))").first()[0] or 0
    ) <= BROADCAST_BYTES


def broadcast_if_small(table: DataFrame, row_bytes_expr: str) -> DataFrame:
    """Add a broadcast hint to a saved table if it is small enough; otherwise leave it for a shuffle join."""
    return broadcast(table) if fits_broadcast(table, row_bytes_expr) else table


def salted_join(
    rows: DataFrame,
    side: DataFrame,
    key: str,
    how: str = "inner",
    uses: str | None = None,
) -> DataFrame:
    """Join ``rows`` to ``side``, which has one row per ``key``, salting any skewed keys.

    Rows with a skewed key are salted by a hash of their content, and the matching ``side`` row is replicated for each
    salt value. ``uses`` names the ``side`` column with each key's row count; if omitted, the counts are computed first.
    """
    key_counts = (
        select_columns(side, key, n=uses)
        if uses
        else rows.groupBy(key).agg(*named(n="count(*)"))
    )
    skewed_keys = select_columns(
        key_counts.filter(f"n > {ROWS_PER_SLICE}"),
        key,
        slices=f"ceil(n / {ROWS_PER_SLICE})",
    )
    if skewed_keys.isEmpty():
        return rows.join(side, key, how)
    skewed_keys = SkewAwareLookup(skewed_keys, [key], "slices")
    row_hash = f"xxhash64({', '.join(map(quoted, rows.columns))})"
    salted = with_columns(
        skewed_keys.attach(rows),
        slice=f"if(slices IS NULL, 0, pmod({row_hash}, slices))",
    ).drop("slices")
    replicated = with_columns(
        skewed_keys.attach(side), slice="explode(sequence(0L, coalesce(slices, 1) - 1))"
    ).drop("slices")
    return salted.join(replicated, [key, "slice"], how).drop("slice")


def adaptive_left_join(
    rows: DataFrame, side: DataFrame, key: str, is_small: bool
) -> DataFrame:
    """Left join to ``side``, using a broadcast join if ``is_small`` and a salted join otherwise."""
    return (
        rows.join(broadcast(side), key, "left")
        if is_small
        else salted_join(rows, side, key, "left")
    )


def filter_by_keys(rows: DataFrame, key: str, keys: DataFrame, how: str) -> DataFrame:
    """Apply a null-safe semi or anti join on the expression ``key`` against a saved table with one narrow column."""
    lookup_keys = broadcast_if_small(
        keys.toDF("listed"), "greatest(24, 4 + octet_length(string(listed)))"
    )
    return (
        select_columns(rows, whole="struct(*)", key=key)
        .join(lookup_keys, expr("key <=> listed"), how)
        .select("whole.*")
    )


def sample_per_class(rows: DataFrame, key: str, label: str, most: int) -> DataFrame:
    """Sample up to ``most`` distinct values of ``key`` per ``label`` by hash, independently of row order.

    Only keys that hash below a threshold are shuffled: about twice ``most``, even for the largest class.
    """
    keys = rows.select(key, label).dropna()
    class_sizes = SkewAwareLookup(
        keys.groupBy(label).agg(count("*").alias("class_size")), [label], "class_size"
    )
    uniform_hash = f"shiftrightunsigned(xxhash64({key}), 11) / {2**53}D"
    candidates = (
        class_sizes.attach(keys)
        .filter(f"{uniform_hash} * class_size <= {2 * most + 100}")
        .distinct()
    )
    ranked = with_columns(
        candidates,
        place=f"row_number() OVER (PARTITION BY {label} ORDER BY {uniform_hash}, {key})",
    )
    return ranked.filter(f"place <= {most}").select(key, label, "class_size")


def lower_ascii(text: str) -> str:
    """Build a SQL expression that lowercases only A-Z. Pure ASCII input uses Spark's much faster ``lower``."""
    translate_expr = (
        f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )
    return f"if(octet_length({text}) = char_length({text}), lower({text}), {translate_expr})"
