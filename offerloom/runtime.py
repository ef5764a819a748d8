"""Spark session setup, checkpoint and scratch directories, and concurrent execution of Spark actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 8
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Customer rows are small but compute-heavy, so limit AQE partition coalescing to avoid leaving cores idle.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}

_row_counts: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def build_session(
    master: str | None = None, config: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the project defaults. Jobs also run unchanged on any classic Spark session."""
    builder = SparkSession.builder.appName("offerloom").config(
        map={**SESSION_DEFAULTS, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if shared_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="offerloom-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(table: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    get_shared_dir(table.sparkSession)
    return table.checkpoint()


def store_with_row_count(
    store_fn: Callable[[DataFrame], DataFrame], table: DataFrame
) -> DataFrame:
    """Materialize or save a DataFrame with ``store_fn``, caching the observed count so ``row_count`` needs no scan."""
    observation = Observation()
    stored_df = store_fn(table.observe(observation, count("*").alias("rows")))
    _row_counts[stored_df] = observation.get["rows"]
    return stored_df


def row_count(table: DataFrame) -> int:
    """Return the row count, computing it at most once. The underlying data must not change."""
    if table not in _row_counts:
        _row_counts[table] = table.count()
    return _row_counts[table]


def create_small_table(
    spark: SparkSession, columns: Mapping[str, Sequence], schema: str | None = None
) -> DataFrame:
    """Create a single-partition DataFrame from small driver-side data, such as model parameters."""
    return spark.createDataFrame(pa.table(dict(columns)), schema).coalesce(1)


@contextmanager
def background(
    spark: SparkSession, at_once: int = MAX_CONCURRENT_ACTIONS
) -> Iterator[Callable[..., Future]]:
    """Yield ``submit(action, *args)``, which runs a Spark action in a thread pool without blocking.

    Running independent actions concurrently improves executor utilization. Actions start in submission order, so
    one can safely wait on the result of an earlier one. On exit, the context manager waits for all actions and
    raises the first failure.
    """
    futures: list[Future] = []
    with ThreadPoolExecutor(at_once) as pool:

        def submit(action: Callable, *args) -> Future:
            future = pool.submit(inheritable_thread_target(spark)(action), *args)
            futures.append(future)
            return future

        yield submit
        for future in futures:
            future.result()


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], T]],
    at_once: int = MAX_CONCURRENT_ACTIONS,
) -> list[T]:
    """Run independent actions concurrently and return their results in input order."""
    with background(spark, at_once) as submit:
        futures = [submit(action) for action in actions]
    return [future.result() for future in futures]
