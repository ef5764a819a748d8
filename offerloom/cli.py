"""Command-line interface. Run with ``python -m offerloom <job> ...`` or through ``spark-submit``."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import Field, dataclass, fields

from pyspark.errors import SparkRuntimeException
from pyspark.sql import SparkSession

from offerloom.errors import InputError
from offerloom.jobs import (
    baseline,
    campaigns,
    cluster_first,
    cluster_report,
    column_check,
    conversion_audit,
    dataset_acceptance,
    export,
    feature_drift,
    history,
    holdings_upsert,
    hybrid,
    ingest,
    input_check,
    late_transactions,
    learned,
    model_transfer,
    multi_dataset,
    offer_refresh,
    own_columns,
    postprocess,
    prepared_inputs,
    segment_migration,
    similarity_blend,
    staged,
    undated_holdings,
    walk_forward,
)
from offerloom.plans.monthly import filter_feature_month
from offerloom.runtime import build_session
from offerloom.settings import Settings
from offerloom.sources import files
from offerloom.sources.inputs import Inputs
from offerloom.sources.schemas import SCHEMAS, get_declared_schema
from offerloom.sources.table_folder import TableFolder
from offerloom.streaming.conversion_hits import ConversionHits
from offerloom.streaming.current_holdings import CurrentHoldings
from offerloom.streaming.daily_funnel import DailyFunnel
from offerloom.streaming.live_offers import LiveOffers
from offerloom.streaming.live_table import LiveTable
from offerloom.streaming.txn_features import TransactionFeatures


def _input_path(text: str) -> tuple[str, str]:
    table, _, path = text.partition("=")
    if table not in SCHEMAS or not path:
        raise argparse.ArgumentTypeError(
            f"expected TABLE=PATH with one of {', '.join(SCHEMAS)}"
        )
    return table, path


def _capacity(text: str) -> tuple[str, int]:
    product, _, capacity = text.partition("=")
    if not capacity.isdigit():
        raise argparse.ArgumentTypeError("expected PRODUCT=OFFERS, such as PL=5000")
    return product, int(capacity)


def _build_setting_option(setting: Field) -> dict:
    description = setting.metadata["help"]
    if setting.type is bool:
        return {"action": "store_true", "help": description}
    if isinstance(setting.default, tuple):
        return {"nargs": "+", "default": setting.default, "help": description}
    return {
        "type": setting.type,
        "default": setting.default,
        "help": f"{description} (default: {setting.default!r})",
    }


OPTIONS = {
    "input_dir": {"required": True, "help": "folder of the raw inputs"},
    "input": {
        "action": "append",
        "type": _input_path,
        "metavar": "TABLE=PATH",
        "help": "an input that lies elsewhere",
    },
    "text_ids": {
        "action": "store_true",
        "help": "read identifiers as text instead of numbers",
    },
    "output_dir": {"required": True, "help": "folder for the job's tables"},
    "from_dir": {
        "required": True,
        "help": "output folder of the job that this one follows",
    },
    "landing_dir": {
        "required": True,
        "help": "folder in which the stream's Parquet files arrive",
    },
    "every": {
        "help": "keep running with this interval, such as '1 minute'; otherwise stop once caught up"
    },
    "runs": {
        "nargs": "+",
        "required": True,
        "help": "names of the run folders within the output folder",
    },
    "datasets": {
        "nargs": "+",
        "help": "datasets to run (default: all registered ones)",
    },
    "dataset_folders": {
        "action": "store_true",
        "help": "each dataset's inputs lie in a subfolder of its name",
    },
    "tables": {"nargs": "+", "help": "tables to export (default: all)"},
    "stage": {"choices": staged.STAGES, "help": "run just this stage, finished or not"},
    "until": {
        "choices": staged.STAGES,
        "default": staged.STAGES[-1],
        "help": "stop after this stage",
    },
    "reports": {
        "action": "store_true",
        "help": "also save each stage's matrices, checks and test results",
    },
    "charts": {
        "action": "store_true",
        "help": "also save the customer map and the score histogram",
    },
    "month": {
        "help": "the month to score, as YYYY-MM (default: every unfinished month)"
    },
    "months": {
        "nargs": "+",
        "help": "the months to evaluate, as YYYY-MM (default: all that can be)",
    },
    "buckets": {
        "type": int,
        "help": "buckets of customers (default: the number of shuffle partitions)",
    },
    "model_dir": {
        "required": True,
        "help": "output folder of the job that fitted the model",
    },
    "capacity": {
        "action": "append",
        "type": _capacity,
        "metavar": "PRODUCT=OFFERS",
        "help": "a product's capacity",
    },
    "baseline_month": {
        "help": "the month to compare with, as YYYY-MM (default: the earliest)"
    },
    "warning_level": {
        "type": float,
        "default": feature_drift.WARNING_THRESHOLD,
        "help": "stability index that warns",
    },
    "loads": {
        "type": int,
        "default": 1,
        "help": "cut the new files into this many loads",
    },
    **{setting.name: _build_setting_option(setting) for setting in fields(Settings)},
}
RAW_INPUT_OPTIONS = ("input_dir", "input", "text_ids")
STREAM_OPTIONS = ("landing_dir", "every", "text_ids")
OUTLIER_OPTIONS = ("outlier_method", "lower_quantile", "upper_quantile")
CUSTOM_COLUMN_OPTIONS = ("own_columns", "exclude")
KNN_OPTIONS = ("top_n", "neighbors", "max_levels", "seed", *CUSTOM_COLUMN_OPTIONS)
LOOKALIKE_OPTIONS = (*KNN_OPTIONS, "clusters", "snapshot_month")
CHART_OPTIONS = ("charts", "projection_sample")


@dataclass(frozen=True)
class Call:
    """The Spark session, parsed options and settings for one CLI invocation."""

    spark: SparkSession
    options: argparse.Namespace
    settings: Settings

    @property
    def inputs(self) -> Inputs:
        options = self.options
        dataset_folders = getattr(options, "dataset_folders", False)
        return Inputs(
            self.spark,
            options.input_dir,
            dict(options.input or ()),
            options.text_ids,
            dataset_folders,
        )

    @property
    def out(self) -> TableFolder:
        return TableFolder(self.spark, self.options.output_dir)

    @property
    def earlier(self) -> TableFolder:
        return TableFolder(self.spark, self.options.from_dir)

    def follow(self, table: LiveTable) -> None:
        schema = get_declared_schema(table.source, self.options.text_ids)
        table.start(
            table.events(self.options.landing_dir, schema), self.options.every
        ).awaitTermination()


JOBS: dict[Callable[[Call], None], tuple[str, ...]] = {}


def job(*options: str):
    """Register a function as a subcommand of the same name, using its docstring as the help text."""

    def register(function: Callable[[Call], None]):
        JOBS[function] = ("output_dir", *options)
        return function

    return register


@job(*RAW_INPUT_OPTIONS, "dataset_folders", "buckets")
def prepare_inputs(call: Call) -> None:
    """Write typed inputs for downstream jobs, partitioned by month and bucketed by customer."""
    prepared_inputs.run(call.inputs, call.options.output_dir, call.options.buckets)


@job(*RAW_INPUT_OPTIONS)
def check_inputs(call: Call) -> None:
    """Check whether the raw inputs are ready for scoring."""
    input_check.run(call.inputs, call.out).filter("status IS NOT NULL").show(
        100, truncate=False
    )


@job(*RAW_INPUT_OPTIONS, "dataset_folders")
def check_columns(call: Call) -> None:
    """Show how each source column is read and which values don't conform to their declared type."""
    column_check.run(call.inputs, call.out).filter("status != 'PASS'").show(
        100, truncate=False
    )


@job(*RAW_INPUT_OPTIONS, "top_n")
def score_baseline(call: Call) -> None:
    """Build the feature tables and rank products by the rule-based score."""
    baseline.run_from_inputs(call.inputs, call.out, call.settings)


@job("from_dir", "top_n")
def score_hybrid(call: Call) -> None:
    """Rank products by the six-signal blend, from the tables of score-baseline."""
    hybrid.run(call.earlier, call.out, call.settings)


@job("from_dir", *RAW_INPUT_OPTIONS, "top_n", "feature_month", "test_share", "seed")
def score_learned(call: Call) -> None:
    """Learn signal weights from the conversions and rescore the output of score-hybrid."""
    learned.run(call.earlier, call.inputs, call.out, call.settings)


@job(
    *RAW_INPUT_OPTIONS,
    "stage",
    "until",
    "reports",
    "top_n",
    "feature_month",
    "test_share",
    "seed",
)
def run_stages(call: Call) -> None:
    """Run the feature, baseline, hybrid and learning stages, skipping completed ones."""
    pipeline = staged.StagedRun(
        call.inputs, call.out, call.settings, call.options.reports
    )
    if call.options.stage:
        pipeline.run_stage(call.options.stage)
    else:
        pipeline.resume(call.options.until)
    pipeline.inventory().show(truncate=False)


@job(
    *RAW_INPUT_OPTIONS,
    *LOOKALIKE_OPTIONS,
    "approximate",
    "recall",
    "knn_weight",
    "cluster_weight",
    *CHART_OPTIONS,
)
def score_similarity(call: Call) -> None:
    """Rank products by nearest neighbours across all customers, by cluster, and by a blend of the two."""
    similarity_blend.run(call.inputs, call.out, call.settings, call.options.charts)


@job(
    *RAW_INPUT_OPTIONS,
    *LOOKALIKE_OPTIONS,
    *OUTLIER_OPTIONS,
    "reference_limit",
    *CHART_OPTIONS,
)
def score_cluster_first(call: Call) -> None:
    """Cluster the customers and rank products by nearest-neighbour voting within each cluster."""
    cluster_first.run(call.inputs, call.out, call.settings, call.options.charts)


@job(*RAW_INPUT_OPTIONS, *LOOKALIKE_OPTIONS, *OUTLIER_OPTIONS, "reference_limit")
def score_own_columns(call: Call) -> None:
    """Like score-cluster-first, with every delivered column as a feature."""
    own_columns.run(call.inputs, call.out, call.settings)


@job(*RAW_INPUT_OPTIONS, *KNN_OPTIONS, *OUTLIER_OPTIONS, "reference_limit")
def score_undated(call: Call) -> None:
    """Rank products for customers in landed holdings files that don't specify a month."""
    undated_holdings.run(call.inputs, call.out, call.settings)


@job(*RAW_INPUT_OPTIONS, "snapshot_month", *CUSTOM_COLUMN_OPTIONS)
def build_snapshots(call: Call) -> None:
    """Rebuild point-in-time customer snapshots for one month or all months."""
    history.run(call.inputs, call.out, call.settings.snapshot_month, call.settings)


@job(*RAW_INPUT_OPTIONS, "months", *KNN_OPTIONS, *OUTLIER_OPTIONS, "reference_limit")
def walk_forward_backtest(call: Call) -> None:
    """Backtest three recommenders on past months against the products acquired in the following month."""
    walk_forward.run(call.inputs, call.out, call.settings, call.options.months).show(
        100, truncate=False
    )


@job(
    *RAW_INPUT_OPTIONS,
    "snapshot_month",
    "clusters",
    "max_levels",
    "seed",
    *CUSTOM_COLUMN_OPTIONS,
    *OUTLIER_OPTIONS,
)
def fit_segments(call: Call) -> None:
    """Cluster one month's customers and save the segmentation model."""
    segment_migration.fit(call.inputs, call.out, call.settings)


@job("model_dir", *RAW_INPUT_OPTIONS, "snapshot_month", *CUSTOM_COLUMN_OPTIONS)
def apply_segments(call: Call) -> None:
    """Assign one month's customers to saved segments and report segment migration."""
    segment_migration.apply(
        call.inputs,
        TableFolder(call.spark, call.options.model_dir),
        call.out,
        call.settings,
    )


@job(*RAW_INPUT_OPTIONS, "datasets", "dataset_folders", "feature_month")
def fit_transfer(call: Call) -> None:
    """Fit each dataset's conversion model on the other datasets."""
    model_transfer.fit(
        model_transfer.build_labelled_signals(call.inputs, call.settings),
        call.out,
        call.options.datasets,
    )


@job(
    "model_dir",
    *RAW_INPUT_OPTIONS,
    "datasets",
    "dataset_folders",
    "feature_month",
    "top_n",
)
def apply_transfer(call: Call) -> None:
    """Rank each dataset's products using its model from fit-transfer."""
    signals_df = model_transfer.build_labelled_signals(call.inputs, call.settings)
    model_folder = TableFolder(call.spark, call.options.model_dir)
    model_transfer.apply(
        signals_df, model_folder, call.out, call.settings.top_n, call.options.datasets
    )
    call.out.read("hit_rates").show(truncate=False)


@job(*RAW_INPUT_OPTIONS, "feature_month")
def build_campaigns(call: Call) -> None:
    """Build a ranked contact list of eligible customers for each product, with gains by decile."""
    campaigns.build_contact_lists(call.inputs, call.out, call.settings)


@job(*RAW_INPUT_OPTIONS, "feature_month", "capacity")
def allocate_offers(call: Call) -> None:
    """Allocate at most one offer per customer within each product's capacity, highest scores first."""
    campaigns.allocate(
        call.inputs, call.out, call.settings, dict(call.options.capacity or ())
    )


@job(*RAW_INPUT_OPTIONS, "baseline_month", "months", "warning_level")
def check_drift(call: Call) -> None:
    """Show the features whose distribution has drifted from a baseline month."""
    options = call.options
    report = feature_drift.run(
        call.inputs,
        call.out,
        options.baseline_month,
        options.months,
        options.warning_level,
    )
    report.filter("status = 'WARN'").show(100, truncate=False)


@job(*RAW_INPUT_OPTIONS, "datasets", "dataset_folders")
def check_datasets(call: Call) -> None:
    """Show where a dataset violates the expected relationships between profile, behaviour and holdings."""
    results = dataset_acceptance.run(call.inputs, call.out, call.options.datasets)
    results.filter("status != 'PASS'").show(100, truncate=False)


@job(*RAW_INPUT_OPTIONS, "feature_month")
def audit_conversions(call: Call) -> None:
    """Validate reported conversions against known customers, the month and prior holdings."""
    conversion_audit.run(call.inputs, call.out, call.settings)


@job(
    *RAW_INPUT_OPTIONS,
    "datasets",
    "dataset_folders",
    *LOOKALIKE_OPTIONS,
    *OUTLIER_OPTIONS,
    "reference_limit",
)
def run_datasets(call: Call) -> None:
    """Run score-cluster-first on each registered dataset and stack the results."""
    multi_dataset.run(call.inputs, call.out, call.settings, call.options.datasets).show(
        truncate=False
    )


@job("from_dir", *RAW_INPUT_OPTIONS, "top_n", *OUTLIER_OPTIONS)
def postprocess_run(call: Call) -> None:
    """Recompute cluster statistics, outlier diagnostics and accuracy from a saved run."""
    postprocess.run(call.earlier, call.inputs, call.out, call.settings).show(
        truncate=False, vertical=True
    )


@job("runs")
def report_clusters(call: Call) -> None:
    """Summarise the clusters of saved runs in business terms."""
    cluster_report.run(call.out, call.options.runs)


@job("from_dir", "tables")
def export_csv(call: Call) -> None:
    """Export a job's tables as CSV with a header row."""
    export.run(call.earlier, call.options.output_dir, call.options.tables)


@job(*RAW_INPUT_OPTIONS)
def ingest_files(call: Call) -> None:
    """Ingest landed branch CSV files into typed holdings and conversions tables."""
    ingest.run(call.inputs, call.out)


@job(*RAW_INPUT_OPTIONS, "loads")
def upsert_holdings(call: Call) -> None:
    """Upsert newly landed holdings files into the holdings table."""
    holdings_upsert.run(call.inputs, call.out, call.options.loads)


@job(*RAW_INPUT_OPTIONS)
def merge_late(call: Call) -> None:
    """Merge late-arriving transactions into the stored monthly transaction features."""
    late_transactions.run(call.inputs, call.out)


@job(*RAW_INPUT_OPTIONS, "month", "top_n")
def refresh_offers(call: Call) -> None:
    """Score a month and merge its offers into the current offers table."""
    offer_refresh.run(call.inputs, call.out, call.settings, call.options.month)


@job(*STREAM_OPTIONS)
def follow_transactions(call: Call) -> None:
    """Incrementally update the transaction features from a transaction stream."""
    call.follow(TransactionFeatures(call.out))


@job(*STREAM_OPTIONS)
def follow_clicks(call: Call) -> None:
    """Incrementally update the daily funnel from a clickstream."""
    call.follow(DailyFunnel(call.out))


@job(*STREAM_OPTIONS)
def follow_holdings(call: Call) -> None:
    """Incrementally update each customer's latest holdings from a stream of monthly records."""
    call.follow(CurrentHoldings(call.out))


@job("from_dir", *STREAM_OPTIONS, "feature_month")
def follow_hits(call: Call) -> None:
    """Count daily conversions and hits for the offers from score-hybrid."""
    call.follow(
        ConversionHits(
            call.out,
            filter_feature_month(call.earlier.read(hybrid.OFFERS), call.settings),
        )
    )


@job("from_dir", *STREAM_OPTIONS, "feature_month", "top_n")
def follow_offers(call: Call) -> None:
    """Replace the offers from score-hybrid as customers acquire the products."""
    scores = filter_feature_month(call.earlier.read(hybrid.SCORES), call.settings)
    call.follow(LiveOffers(call.out, scores, call.settings.top_n))


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="offerloom", description="Decide what to offer each customer next."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for function, options in JOBS.items():
        name = function.__name__.replace("_", "-")
        summary = function.__doc__
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, allow_abbrev=False
        )
        subparser.set_defaults(function=function)
        for option in options:
            subparser.add_argument(f"--{option.replace('_', '-')}", **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    options = parser.parse_args(argv)
    try:
        settings = Settings(
            **{
                field.name: getattr(options, field.name, field.default)
                for field in fields(Settings)
            }
        )
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    context = Call(
        SparkSession.getActiveSession() or build_session(), options, settings
    )
    try:
        options.function(context)
    except InputError as error:
        parser.exit(1, f"offerloom: {error}\n")
    except SparkRuntimeException as error:
        if error.getCondition() != "USER_RAISED_EXCEPTION":
            raise
        parser.exit(1, f"offerloom: {error.getMessageParameters()['errorMessage']}\n")
    print(
        f"{options.output_dir} holds: {', '.join(files.entries(context.spark, options.output_dir))}"
    )
