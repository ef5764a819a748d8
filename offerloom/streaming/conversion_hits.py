"""Monitor the published offers: conversions and hits per day, as outcomes are reported."""

from pyspark.sql import DataFrame, SparkSession

from offerloom.catalog import CUSTOMER_PRODUCT_KEY
from offerloom.functions.sql import named, select_columns
from offerloom.operators.conversions import clean_conversions
from offerloom.operators.lookup import SkewAwareLookup
from offerloom.operators.reshape import union_all
from offerloom.operators.scores import hybrid_offers
from offerloom.plans import monthly
from offerloom.runtime import materialize
from offerloom.settings import DEFAULTS, Settings
from offerloom.sources.inputs import Inputs
from offerloom.sources.keyed_table import KeyedTable
from offerloom.sources.schemas import CONVERSIONS
from offerloom.sources.table_folder import TableFolder
from offerloom.streaming.live_table import LiveTable

_METRIC_CONDITIONS = {
    "conversions": "true",
    "hits_at_1": "recommendation_rank = 1",
    "hits_at_3": "recommendation_rank <= 3",
}


class ConversionHits(LiveTable):
    """Counts each customer-product pair once, on its earliest conversion date; late data can move it to an earlier day.

    ``offers`` holds one month's published offers. They are saved with the table on the first run and never updated.
    """

    source = CONVERSIONS
    keys = ["conversion_day"]

    def __init__(self, folder: TableFolder, offers: DataFrame):
        super().__init__(folder)
        self.pairs = KeyedTable(
            folder.spark, folder.path_of("pairs"), CUSTOMER_PRODUCT_KEY
        )
        self.offers = folder.write_once(
            "offers", offers.select(*CUSTOMER_PRODUCT_KEY, "recommendation_rank")
        )

    def changes(self, events_df: DataFrame) -> DataFrame:
        return (
            clean_conversions(events_df)
            .groupBy(*CUSTOMER_PRODUCT_KEY)
            .agg(*named(first_date="min(conversion_date)"))
        )

    def has_applied(self, label: str) -> bool:
        return self.pairs.last_label() == label

    def apply(self, batch_df: DataFrame, label: str) -> None:
        """Add the batch's pairs to the daily counts and retract their previous contributions.

        The pairs are upserted last, so that a batch replayed after a failure still sees their previous dates.
        """
        incoming = SkewAwareLookup(batch_df, CUSTOMER_PRODUCT_KEY)
        ranked_df = materialize(
            incoming.table.join(
                incoming.restrict(self.offers), CUSTOMER_PRODUCT_KEY, "left"
            )
        )
        if self.table.last_label() != label:
            count_dfs = [_to_count_deltas(ranked_df, 1)]
            if self.pairs.exists():
                count_dfs += [
                    _to_count_deltas(self.pairs.read(incoming), -1),
                    self.table.read(),
                ]
            daily_counts_df = (
                union_all(count_dfs)
                .groupBy(*self.keys)
                .agg(*named({name: f"sum({name})" for name in _METRIC_CONDITIONS}))
            )
            self.table.replace(daily_counts_df.filter("conversions > 0"), label)
        self.pairs.upsert(ranked_df, label)


def _to_count_deltas(pairs_df: DataFrame, sign: int) -> DataFrame:
    delta_exprs = {
        name: f"if({condition}, {sign}, 0)"
        for name, condition in _METRIC_CONDITIONS.items()
    }
    return select_columns(
        pairs_df,
        conversion_day="coalesce(string(first_date), 'unknown')",
        **delta_exprs,
    )


def stream_conversion_hits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Stream all conversions and return daily conversion and hit counts for the feature month's hybrid offers."""
    inputs = Inputs(spark, data_dir).open(*monthly.HYBRID_INPUTS, CONVERSIONS)
    offers = hybrid_offers(
        monthly.score_feature_month(inputs, settings), settings.top_n
    )
    return ConversionHits(
        TableFolder.at(spark, output_dir, "hit-stream"), offers
    ).backfill(inputs)
