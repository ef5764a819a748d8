"""Score each month incrementally and maintain a table of every customer's current offers."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from offerloom.catalog import CUSTOMER_MONTH_KEY
from offerloom.errors import NotEnoughDataError
from offerloom.functions.sql import literal, create_empty_df, select_columns
from offerloom.operators.cooccurrence import with_monthly_portfolio
from offerloom.operators.customers import drop_null_keys
from offerloom.operators.scores import (
    SCORING_COLUMNS,
    build_candidate_lists,
    hybrid_scoring,
    explode_offers,
)
from offerloom.plans import monthly
from offerloom.runtime import run_concurrently, materialize
from offerloom.settings import DEFAULTS, Settings
from offerloom.sources import files
from offerloom.sources.inputs import Inputs
from offerloom.sources.keyed_table import KeyedTable
from offerloom.sources.schemas import PROPENSITY
from offerloom.sources.table_folder import TableFolder

MAX_CONCURRENT_MONTHS = 4
OFFER_COLUMNS = {
    "customer_id": "bigint",
    "recommendation_rank": "int",
    "month_period": "string",
    "product_code": "string",
    "hybrid_score": "double",
}


class OfferStore:
    """Storage for each month's offers and every customer's current offers.

    Each customer has one row with an array of offers. The row is kept as a tombstone when the array is empty, so
    backfilling an older month cannot restore offers that a newer month removed.
    """

    def __init__(self, folder: TableFolder):
        self.by_month = folder.subfolder("monthly_offers")
        self.current = KeyedTable(
            folder.spark, folder.path_of("current_offers"), ["customer_id"]
        )
        self._progress = folder.subfolder("progress")

    def is_finished(self, month: str) -> bool:
        return (
            files.read_text_file(self._progress.spark, self._progress.path_of(month))
            == "finished"
        )

    def refresh(
        self, inputs: Inputs, months: Sequence[str], settings: Settings = DEFAULTS
    ) -> None:
        """Score each month independently, and upsert the results in chronological order."""
        months = sorted(set(months))
        if not months:
            return
        for month in months:
            self._note(month, "started")
        features = with_monthly_portfolio(
            monthly.build_hybrid_features(inputs, months)[0]
        )
        if len(months) > 1:
            features = materialize(
                features.select(
                    *(name for name in SCORING_COLUMNS if name in features.columns)
                )
            )

        def score_month(month: str) -> DataFrame:
            scores = hybrid_scoring(
                features.filter(f"month_period = {literal(month)}")
            ).scores
            offers = select_columns(
                build_candidate_lists(scores),
                *CUSTOMER_MONTH_KEY,
                offers=f"slice(candidates, 1, {settings.top_n})",
            )
            return self.by_month.write(month, offers)

        monthly_offers = run_concurrently(
            inputs.spark,
            [partial(score_month, month) for month in months],
            MAX_CONCURRENT_MONTHS,
        )
        for month, offers in zip(months, monthly_offers):
            self._merge(month, offers)
            self._note(month, "finished")

    def read(self) -> DataFrame:
        if not self.current.exists():
            return create_empty_df(self.current.spark, OFFER_COLUMNS)
        return explode_offers(self.current.read()).select(*OFFER_COLUMNS)

    def _merge(self, month: str, offers: DataFrame) -> None:
        # Each load is labelled with the latest month so far, so only a backfill needs to read the stored rows.
        latest_month = max(self.current.last_label() or month, month)
        if month < latest_month:
            newer_offers = self.current.read().filter(
                f"month_period > {literal(month)}"
            )
            offers = offers.join(newer_offers, "customer_id", "left_anti")
        self.current.upsert(offers, latest_month)

    def _note(self, month: str, status: str) -> None:
        files.write_text_file(
            self._progress.spark, self._progress.path_of(month), status
        )


def run(
    inputs: Inputs,
    folder: TableFolder,
    settings: Settings = DEFAULTS,
    month: str | None = None,
) -> DataFrame:
    """Refresh ``month``, or every unfinished month in the propensity table, and return the current offers."""
    store = OfferStore(folder)
    propensity = inputs.open(*monthly.HYBRID_INPUTS).table(PROPENSITY)
    available_months = [
        row.month_period
        for row in drop_null_keys(propensity)
        .select("month_period")
        .distinct()
        .collect()
    ]
    if month is not None and month not in available_months:
        raise NotEnoughDataError(f"there are no propensities for {month}")
    store.refresh(
        inputs,
        [month] if month else [m for m in available_months if not store.is_finished(m)],
        settings,
    )
    return store.read()


def monthly_offer_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each customer's offers from the latest month in which they were scored."""
    return run(
        Inputs(spark, data_dir),
        TableFolder.at(spark, output_dir, "offer-store"),
        settings,
    )
