"""Merge late-arriving transactions (loaded after their month closed) into the stored monthly product features."""

from pyspark.sql import DataFrame, SparkSession

from offerloom.catalog import CUSTOMER_MONTH_PRODUCT_KEY
from offerloom.functions.sql import named, select_columns
from offerloom.operators.lookup import SkewAwareLookup
from offerloom.operators.transactions import (
    IS_LATE,
    TRANSACTION_TYPE_CONDITIONS,
    build_features_from_totals,
    aggregate_payment_totals,
)
from offerloom.runtime import materialize
from offerloom.sources.inputs import Inputs
from offerloom.sources.keyed_table import KeyedTable
from offerloom.sources.schemas import REQUIRED_COLUMNS, TRANSACTIONS
from offerloom.sources.table_folder import TableFolder

FEATURES = "features"
CORRECTED = "corrected_features"

# Order-independent checksum of a key's transactions, used to detect inserts, updates and deletes.
_DIGEST_FIELDS = ", ".join(
    [
        "txn_id IS NULL",
        "amount",
        "string(codes)",
        *(f"is_{txn_type} IS NULL" for txn_type in TRANSACTION_TYPE_CONDITIONS),
    ]
)
_DIGEST = f"sum(CAST(xxhash64({_DIGEST_FIELDS}) AS DECIMAL(20, 0)))"


class FeatureStore:
    """Stores one feature row per key, with a digest of its source transactions.

    A merge writes only the keys whose digest changed, so it is idempotent and safe to retry after a failure. A key
    whose transactions were all deleted remains as a tombstone with a null digest and is excluded from reads.
    """

    def __init__(self, folder: TableFolder):
        self.table = KeyedTable(
            folder.spark, folder.path_of(FEATURES), CUSTOMER_MONTH_PRODUCT_KEY
        )

    def read(self, key_filter: SkewAwareLookup | None = None) -> DataFrame:
        return self.table.read(key_filter).filter("digest IS NOT NULL").drop("digest")

    def merge(self, totals: DataFrame, label: str) -> None:
        """Sync the table with the features built from ``totals``: upsert changed keys and soft-delete missing ones."""
        features = build_features_from_totals(totals, digest="sum(digest)")
        if not self.table.exists():
            self.table.replace(features, label)
            return
        stored_digests = select_columns(
            self.table.read(), *CUSTOMER_MONTH_PRODUCT_KEY, stored="digest"
        )
        joined = features.join(stored_digests, CUSTOMER_MONTH_PRODUCT_KEY, "full")
        changed = materialize(joined.filter("NOT digest <=> stored").drop("stored"))
        if not changed.isEmpty():
            self.table.upsert(changed, label)


def run(inputs: Inputs, folder: TableFolder) -> DataFrame:
    """Merge all transactions into the feature store and return the rows changed by late arrivals.

    A new store is first initialized from the on-time transactions. The transactions are read only once.
    """
    transactions = inputs.table(
        TRANSACTIONS, [*REQUIRED_COLUMNS[TRANSACTIONS], "loaded_at"]
    )
    totals = materialize(
        aggregate_payment_totals(transactions, {"is_late": IS_LATE}, digest=_DIGEST)
    )
    on_time = totals.filter("NOT is_late")
    store = FeatureStore(folder)
    if not store.table.exists():
        store.merge(on_time, "on-time")
    store.merge(totals, "merged")

    aggregations = named(
        has_late="any(is_late)",
        previous_txn_count="sum(product_txn_count) FILTER (WHERE NOT is_late)",
    )
    late_keys = SkewAwareLookup(
        totals.groupBy(*CUSTOMER_MONTH_PRODUCT_KEY)
        .agg(*aggregations)
        .filter("has_late"),
        CUSTOMER_MONTH_PRODUCT_KEY,
    )
    change_kind = "if(previous_txn_count IS NULL, 'inserted', 'updated')"
    changes = select_columns(
        late_keys.table,
        *CUSTOMER_MONTH_PRODUCT_KEY,
        change_kind=change_kind,
        previous_txn_count="previous_txn_count",
    )
    return folder.write(
        CORRECTED, changes.join(store.read(late_keys), CUSTOMER_MONTH_PRODUCT_KEY)
    )


def late_transaction_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the corrected features for each customer, month and product with a late-arriving transaction."""
    return run(
        Inputs(spark, data_dir), TableFolder.at(spark, output_dir, "transaction-store")
    )
