"""Run the feature, baseline, hybrid and learning stages in order, resuming where an earlier run stopped."""

import logging

from pyspark.sql import DataFrame, SparkSession

from offerloom.functions.sql import literal, named
from offerloom.jobs import baseline, features, hybrid, input_check, learned
from offerloom.operators.reshape import union_all
from offerloom.settings import DEFAULTS, Settings
from offerloom.sources import files
from offerloom.sources.inputs import Inputs
from offerloom.sources.table_folder import TableFolder

log = logging.getLogger(__name__)

# The outputs of each stage, and the saved tables that make up each output.
STAGE_RESULTS = {
    "features": {name: [name] for name in ("lookup_codes", *features.FEATURE_TABLES)},
    "baseline": {
        "baseline_scores": [baseline.SCORES],
        "baseline_recommender_job": [baseline.OFFERS],
    },
    "hybrid": {
        "hybrid_scores": [hybrid.SCORES],
        "hybrid_recommender_job": [hybrid.OFFERS],
        "holdout_metrics": [hybrid.HOLDOUT_METRICS],
    },
    "learned": {
        "learned_weights": [learned.WEIGHTS],
        "learned_scores": [learned.SCORES],
        "learned_recommender_job": list(learned.OFFER_TABLES),
    },
}
STAGES = tuple(STAGE_RESULTS)


class StagedRun:
    """A resumable run with one subfolder per stage. A progress file in the run's folder lists the finished stages."""

    def __init__(
        self,
        inputs: Inputs,
        out: TableFolder,
        settings: Settings = DEFAULTS,
        reports: bool = False,
    ):
        self.inputs = inputs
        self.out = out
        self.settings = settings
        self.reports = reports
        self._progress = out.path_of("_finished_stages")

    def finished(self) -> list[str]:
        recorded_stages = (
            files.read_text_file(self.out.spark, self._progress) or ""
        ).split()
        return [stage for stage in STAGES if stage in recorded_stages]

    def resume(self, until: str = STAGES[-1]) -> list[str]:
        """Run the unfinished stages up to and including ``until`` and return their names."""
        finished = self.finished()
        pending = [
            stage
            for stage in STAGES[: STAGES.index(until) + 1]
            if stage not in finished
        ]
        for stage in pending:
            self.run_stage(stage)
        return pending

    def run_stage(self, stage: str) -> None:
        """Run one stage, even if already finished. Downstream stages are invalidated, since their input changes."""
        upstream_stages = [
            name for name in self.finished() if STAGES.index(name) < STAGES.index(stage)
        ]
        files.write_text_file(
            self.out.spark, self._progress, "\n".join(upstream_stages)
        )
        folders = {name: self.out.subfolder(name) for name in STAGES}
        if stage == "features":
            self._check_inputs()
            features.run(self.inputs, folders["features"])
        elif stage == "baseline":
            baseline.run(
                folders["features"], folders["baseline"], self.settings, self.reports
            )
        elif stage == "hybrid":
            hybrid.run(
                folders["features"], folders["hybrid"], self.settings, self.reports
            )
        else:
            learned.run(
                folders["hybrid"],
                self.inputs,
                folders["learned"],
                self.settings,
                self.reports,
            )
        files.write_text_file(
            self.out.spark, self._progress, "\n".join([*upstream_stages, stage])
        )

    def inventory(self) -> DataFrame:
        """Return the row count and distinct customer count for each output of the finished stages."""
        count_dfs = []
        for stage in self.finished():
            names = [
                name for tables in STAGE_RESULTS[stage].values() for name in tables
            ]
            saved = dict(zip(names, self.out.subfolder(stage).read_all(*names)))
            for output_name, tables in STAGE_RESULTS[stage].items():
                df = union_all(saved[name] for name in tables)
                customer_count_expr = (
                    "count(DISTINCT customer_id)"
                    if "customer_id" in df.columns
                    else "bigint(NULL)"
                )
                labels = {
                    "output_name": literal(output_name),
                    "stage_name": literal(stage),
                }
                count_dfs.append(
                    df.agg(
                        *named(
                            labels,
                            row_count="count(*)",
                            customer_count=customer_count_expr,
                        )
                    )
                )
        return union_all(count_dfs)

    def _check_inputs(self) -> None:
        for finding in (
            input_check.run(self.inputs, self.out).filter("status != 'PASS'").collect()
        ):
            log.warning(
                "input check %s of %s: %s",
                finding.check_name,
                finding.subject,
                finding.status,
            )


def staged_run_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run through the baseline stage, resume the remaining stages in a second run, and list the saved outputs."""
    inputs = Inputs(spark, data_dir)
    out = TableFolder.at(spark, output_dir, "staged")
    StagedRun(inputs, out, settings).resume(until="baseline")
    resumed_run = StagedRun(inputs, out, settings)
    resumed_run.resume()
    return resumed_run.inventory()
