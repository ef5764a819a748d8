"""Segment affinity: a product's holding rate among customers with the same persona, income band and lifestage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from offerloom.functions.arithmetic import safe_divide
from offerloom.functions.cleaning import UNKNOWN, category_label
from offerloom.functions.sql import (
    array_expr,
    constant_array,
    with_columns,
    named,
    select_columns,
)
from offerloom.operators.codes import code_column
from offerloom.operators.lookup import SkewAwareLookup
from offerloom.operators.reshape import pack_by_slot, unpack

SEGMENT_COLUMNS = ("persona", "income_band", "lifestage")
SEGMENT_JOIN_KEYS = ["month_period", "segment_key"]


def with_segment_key(customers_df: DataFrame) -> DataFrame:
    """Add ``segment_key``, built from the three category codes, or from the labels if the features are not encoded."""
    code_columns = [code_column(name) for name in SEGMENT_COLUMNS]
    key_parts = array_expr(code_columns)
    if not set(code_columns) <= set(customers_df.columns):
        # Length-prefix the labels to avoid key collisions when a label contains the '|' delimiter.
        labels = f"transform({array_expr(SEGMENT_COLUMNS)}, text -> {category_label('text')})"
        key_parts = (
            f"transform({labels}, label -> concat(octet_length(label), ':', label))"
        )
    return with_columns(customers_df, segment_key=f"concat_ws('|', {key_parts})")


def _assign_segments(months_df: DataFrame) -> DataFrame:
    """Fill null segment keys, assigning customers without demographics to the unknown segment."""
    return with_columns(
        months_df,
        segment_key=f"coalesce(segment_key, '{'|'.join([UNKNOWN] * len(SEGMENT_COLUMNS))}')",
    )


def segment_counts(months_df: DataFrame) -> DataFrame:
    """Aggregate ``customer_count`` and packed ``holder_count`` per month and segment."""
    agg_exprs = named(
        customer_count="count(*)",
        holder_count=pack_by_slot(lambda slot: f"sum(has_product[{slot}])"),
    )
    return _assign_segments(months_df).groupBy(*SEGMENT_JOIN_KEYS).agg(*agg_exprs)


def build_segment_lookup(months_df: DataFrame) -> SkewAwareLookup:
    return SkewAwareLookup(
        segment_counts(months_df), SEGMENT_JOIN_KEYS, "customer_count"
    )


def segment_rates(counts_df: DataFrame) -> DataFrame:
    """Compute the holding rate of each product per month and segment."""
    columns = (*SEGMENT_JOIN_KEYS, "product_code", "customer_count", "holder_count")
    return select_columns(
        unpack(counts_df), *columns, holding_rate="holder_count / customer_count"
    )


def base_rates(counts_df: DataFrame) -> list[float]:
    """Return each product's holding rate across all counted customer-months."""
    rates_expr = pack_by_slot(
        lambda slot: safe_divide(f"sum(holder_count[{slot}])", "sum(customer_count)")
    )
    return counts_df.selectExpr(rates_expr).first()[0]


def with_affinity(
    months_df: DataFrame,
    segment_lookup: SkewAwareLookup,
    fallback_rates: Sequence[float],
) -> DataFrame:
    """Add packed ``segment_affinity_score``: the leave-one-out holding rate within the customer's segment.

    Single-customer segments fall back to the product's base rate.
    """
    peer_rate = "try_divide(holder_count[slot] - held, customer_count - 1)"
    affinity = f"transform(has_product, (held, slot) -> coalesce({peer_rate}, {constant_array(fallback_rates)}[slot]))"
    return with_columns(
        segment_lookup.attach(_assign_segments(months_df)),
        segment_affinity_score=affinity,
    )
