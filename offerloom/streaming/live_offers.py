"""Withdraw an offer as soon as the customer converts on the product, and promote the next best offer."""

from pyspark.sql import DataFrame, SparkSession

from offerloom.functions.sql import select_columns
from offerloom.operators.conversions import (
    clean_conversions,
    aggregate_converted_products,
)
from offerloom.operators.lookup import SkewAwareLookup
from offerloom.operators.reshape import bitmask_contains, product_slot_expr
from offerloom.operators.scores import build_candidate_lists, explode_offers
from offerloom.plans import monthly
from offerloom.settings import DEFAULTS, Settings
from offerloom.sources.inputs import Inputs
from offerloom.sources.schemas import CONVERSIONS
from offerloom.sources.table_folder import TableFolder
from offerloom.streaming.live_table import LiveTable


class LiveOffers(LiveTable):
    """Maintain each customer's top N offers, excluding products they have converted on.

    ``scores`` are one month's hybrid scores. They are persisted with the table on the first run and not recomputed.
    """

    source = CONVERSIONS
    keys = ["customer_id"]

    def __init__(self, folder: TableFolder, scores: DataFrame, top_n: int):
        super().__init__(folder)
        self.top_n = top_n
        self.candidates = folder.write_once(
            "candidates",
            build_candidate_lists(scores).select("customer_id", "candidates"),
        )
        if not self.table.exists():
            self.table.replace(
                select_columns(
                    self.candidates,
                    "customer_id",
                    offers=f"slice(candidates, 1, {top_n})",
                ),
                "initial",
            )

    def changes(self, events: DataFrame) -> DataFrame:
        return aggregate_converted_products(clean_conversions(events))

    def apply(self, batch_df: DataFrame, batch_label: str) -> None:
        remaining_expr = f"filter(candidates, candidate -> {bitmask_contains('taken', product_slot_expr('candidate.product_code'))} = 0)"
        conversion_lookup = SkewAwareLookup(batch_df, self.keys)
        converted_customers = conversion_lookup.table.join(
            conversion_lookup.restrict(self.candidates), self.keys
        )
        self.table.upsert(
            select_columns(
                converted_customers,
                "customer_id",
                offers=f"slice({remaining_expr}, 1, {self.top_n})",
            ),
            batch_label,
        )

    def read(self) -> DataFrame:
        return explode_offers(self.table.read())


def stream_offer_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Stream all conversions and return the remaining hybrid offers for the feature month."""
    inputs = Inputs(spark, data_dir).open(*monthly.HYBRID_INPUTS, CONVERSIONS)
    scores = monthly.score_feature_month(inputs, settings)
    return LiveOffers(
        TableFolder.at(spark, output_dir, "offer-stream"), scores, settings.top_n
    ).backfill(inputs)
