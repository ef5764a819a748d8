"""Run the cluster-first recommender on every registered dataset separately, and union the results."""

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from offerloom.errors import InputError, NotEnoughDataError
from offerloom.functions.sql import (
    with_columns,
    typed_nulls,
    in_list,
    select_columns,
    quoted,
)
from offerloom.jobs import cluster_first, segment_tables
from offerloom.operators import datasets
from offerloom.operators.hit_rates import hit_rate_columns
from offerloom.operators.lookup import SkewAwareLookup
from offerloom.plans import lookalikes
from offerloom.runtime import (
    background,
    run_concurrently,
    materialize,
    row_count,
    new_scratch_dir,
    create_small_table,
)
from offerloom.settings import DEFAULTS, Settings
from offerloom.sources import files
from offerloom.sources.inputs import Inputs
from offerloom.sources.schemas import DEMOGRAPHICS, REGISTRY
from offerloom.sources.table_folder import TableFolder

log = logging.getLogger(__name__)

SUCCESS = "success"
SKIPPED = "skipped_missing_data"
FAILED = "failed"
NOT_RUN = "not_run"
MAX_CONCURRENT_DATASETS = 4
UNION_TABLES = (
    "run_summary",
    "hit_rates",
    "hit_rate_by_product",
    "rank1_confusion",
    segment_tables.PROFILES_TABLE,
    "cluster_exact_values",
    segment_tables.TOP_FEATURES_TABLE,
    "outlier_summary",
)


def run(
    inputs: Inputs,
    out: TableFolder,
    settings: Settings = DEFAULTS,
    only: Sequence[str] | None = None,
) -> DataFrame:
    """Run all datasets, or those in ``only``, writing to ``datasets/<name>``. Return one row per registered dataset.

    The tables in ``summary`` always cover the latest run of every complete dataset, including those not run this time.
    """
    registry = inputs.open(REGISTRY, *cluster_first.INPUTS).table(REGISTRY)
    summary = out.subfolder("summary")
    if only and (
        unknown := set(only)
        - {row.dataset for row in registry.filter(in_list("dataset", only)).collect()}
    ):
        raise InputError(f"not registered: {', '.join(sorted(unknown))}")

    tables = {name: inputs.optional(name, ()) for name in cluster_first.INPUTS}
    if settings.own_columns:
        tables |= {
            name: inputs.delivery(name).table
            for name in lookalikes.CUSTOMER_INPUTS
            if inputs.has(name, ())
        }
    missing_inputs = materialize(datasets.find_missing_inputs(registry, tables))
    # Collect only the complete datasets, since the driver has to launch a run for each of them.
    row_counts = dict(
        missing_inputs.filter("size(lacking) = 0")
        .select("dataset", "row_count")
        .collect()
    )
    folders = {
        name: out.subfolder("datasets").subfolder(name) for name in sorted(row_counts)
    }
    selected = {
        name: row_counts[name] for name in folders if only is None or name in only
    }

    get_dataset_inputs = (
        _partition_inputs(inputs, tables, selected) if selected else None
    )
    with background(out.spark, MAX_CONCURRENT_DATASETS) as submit:
        for dataset_no, name in enumerate(selected):
            submit(
                _run_dataset,
                partial(get_dataset_inputs, dataset_no),
                folders[name],
                settings,
            )
        metadata = summary.write(
            "dataset_metadata",
            datasets.dataset_metadata(registry, tables[DEMOGRAPHICS]),
        )
    return _summarise_runs(folders, missing_inputs, metadata, summary, settings.top_n)


def _partition_inputs(
    inputs: Inputs, tables: dict[str, DataFrame], row_counts: dict[str, int]
) -> Callable[[int], Inputs]:
    """Partition each input by dataset in one pass, and return a function that loads a dataset's inputs by index."""
    spark = inputs.spark
    scratch_dir = new_scratch_dir(inputs.spark, "datasets")
    lookup_data = {
        "dataset": list(row_counts),
        "dataset_no": range(len(row_counts)),
        "dataset_rows": list(row_counts.values()),
    }
    dataset_lookup = SkewAwareLookup(
        create_small_table(spark, lookup_data), ["dataset"], "dataset_rows"
    )

    def write_partitioned(name: str) -> None:
        df = (
            dataset_lookup.attach(tables[name])
            .filter("dataset_no IS NOT NULL")
            .drop("dataset_rows")
        )
        df.hint("rebalance", "dataset_no").write.partitionBy("dataset_no").parquet(
            f"{scratch_dir}/{name}"
        )

    def read_partition(name: str, dataset_no: int) -> DataFrame:
        df = spark.read.schema(tables[name].schema).parquet(
            f"{scratch_dir}/{name}/dataset_no={dataset_no}"
        )
        return _drop_empty_custom_columns(
            df, [column for column in df.columns if column not in inputs.schema(name)]
        )

    run_concurrently(spark, [partial(write_partitioned, name) for name in tables])
    return lambda dataset_no: inputs.with_tables(
        {name: read_partition(name, dataset_no) for name in tables}
    )


def _drop_empty_custom_columns(df: DataFrame, custom_columns: list[str]) -> DataFrame:
    """Drop all-null custom columns, which only other datasets populate."""
    counts = (
        df.selectExpr(*(f"count({quoted(name)})" for name in custom_columns)).first()
        if custom_columns
        else ()
    )
    return df.drop(*(name for name, count in zip(custom_columns, counts) if not count))


def _run_dataset(
    own_inputs: Callable[[], Inputs], folder: TableFolder, settings: Settings
) -> None:
    _write_outcome(folder, FAILED, "stopped before it finished")
    try:
        inputs = own_inputs()
        snapshot = segment_tables.save_snapshot(
            folder, lookalikes.snapshot(inputs, settings)
        )
        if not row_count(snapshot):
            raise NotEnoughDataError("no holdings row names a customer and a month")
        cluster_first.recommend(snapshot, inputs, folder, settings)
    except Exception as error:
        # A failure in one dataset must not block offers for the others.
        log.exception("the run in %s failed", folder.path)
        _write_outcome(folder, FAILED, f"{type(error).__name__}: {error}")
    else:
        _write_outcome(folder, SUCCESS, "")


def _write_outcome(folder: TableFolder, status: str, message: str) -> None:
    files.write_text_file(
        folder.spark, folder.path_of("_outcome"), f"{status}\n{message}"
    )


def _outcome(folder: TableFolder) -> tuple[str, str]:
    status, _, message = (
        files.read_text_file(folder.spark, folder.path_of("_outcome")) or NOT_RUN
    ).partition("\n")
    return status, message


def _summarise_runs(
    folders: dict[str, TableFolder],
    missing_inputs: DataFrame,
    metadata: DataFrame,
    summary: TableFolder,
    top_n: int,
) -> DataFrame:
    """Save the run log and the unioned tables of the successful runs, and return the overview."""
    spark = summary.spark
    outcomes = [_outcome(folder) for folder in folders.values()]
    succeeded = [
        folder
        for folder, (status, _) in zip(folders.values(), outcomes)
        if status == SUCCESS
    ]
    run_data = {
        "dataset": list(folders),
        "folder": [folder.path.rpartition("/")[2] for folder in folders.values()],
        "status": [status for status, _ in outcomes],
        "message": [message for _, message in outcomes],
    }
    runs = create_small_table(
        spark, run_data, ", ".join(f"{name} string" for name in run_data)
    )
    run_log = select_columns(
        missing_inputs.join(runs, "dataset", "left"),
        "dataset",
        status=f"coalesce(status, '{SKIPPED}')",
        message="coalesce(message, 'no rows in ' || array_join(lacking, ', '))",
    )

    def union_across_runs(table_name: str) -> DataFrame:
        if not succeeded:
            return spark.createDataFrame([], summary.read(table_name).schema)
        df = spark.read.parquet(*(folder.path_of(table_name) for folder in succeeded))
        df = with_columns(
            df, folder="url_decode(element_at(split(_metadata.file_path, '/'), -3))"
        )
        return (
            df.join(runs.select("folder", "dataset"), "folder")
            .drop("folder")
            .join(metadata, "dataset", "left")
        )

    tables = {
        name: partial(union_across_runs, name)
        for name in UNION_TABLES
        if succeeded or summary.has(name)
    }
    saved = summary.write_all(tables | {"run_log": run_log})

    count_columns = (
        "customers",
        "feature_columns",
        "recommendation_rows",
        "evaluated_conversions",
        "converted_customers",
    )
    metrics_schema = {
        **dict.fromkeys(count_columns, "bigint"),
        "any_cluster_sampled": "boolean",
        **dict.fromkeys([*hit_rate_columns(top_n), "mrr"], "double"),
    }
    overview = metadata.join(saved["run_log"], "dataset")
    if succeeded:
        overview = overview.join(
            saved["run_summary"].select("dataset", *metrics_schema), "dataset", "left"
        )
    else:
        overview = with_columns(overview, typed_nulls(metrics_schema))
    return overview.select(*metadata.columns, "status", *metrics_schema)


def multi_dataset_run_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return one row per registered dataset with its status and, if its run succeeded, its size and hit rates."""
    return run(
        Inputs(spark, data_dir),
        TableFolder.at(spark, output_dir, "multi-dataset"),
        settings,
    )
