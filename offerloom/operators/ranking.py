"""Ranking of the products that a customer doesn't hold.

Each customer has one row per product, so window partitions stay small regardless of table size.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from offerloom.catalog import FLAG_COLUMNS, PRODUCTS
from offerloom.functions.arithmetic import to_fixed_point, indicator, total
from offerloom.functions.sql import with_columns, literal, inline_rows
from offerloom.operators.ordering import window_clause
from offerloom.operators.reshape import SLOTS, pack_by_slot, product_slot_expr, unpack

# Tie-breakers for products whose scores are equal to nine decimal places.
CATALOG_ORDER = product_slot_expr("product_code")
ALPHABETICAL_ORDER = "product_code"


def ranking_keys(
    score_fn: Callable[[int], str], support_fn: Callable[[int], str]
) -> str:
    """Build a packed column of integer sort keys for a row's products, with null for held products.

    For a given slot, ``score_fn`` returns an expression for a score between 0 and 1, and ``support_fn`` one for a
    count. Ties are broken by that count, then by catalog order.
    """

    def sort_key_expr(slot: int) -> str:
        sort_key = f"shiftleft(bigint({to_fixed_point(score_fn(slot))}), 32) + {support_fn(slot)} * {len(PRODUCTS)}L - {slot}"
        return f"if({FLAG_COLUMNS[PRODUCTS[slot]]} = 0, {sort_key}, NULL)"

    return pack_by_slot(sort_key_expr)


def unpack_with_ranks(packed_df: DataFrame, sort_keys: str, top_n: int) -> DataFrame:
    """Unpack and add ``recommendation_rank`` from ``ranking_keys``, computed within each row to avoid a window."""
    long_df = unpack(
        with_columns(
            packed_df,
            rivals=f"named_struct('keys', {sort_keys})",
            own=pack_by_slot(str),
        )
    )
    rank_expr = "1 + " + total(
        indicator(f"rivals.keys[{slot}] > rivals.keys[own]") for slot in SLOTS
    )
    is_offered = f"rivals.keys[own] IS NOT NULL AND {rank_expr} <= {top_n}"
    return with_columns(
        long_df, recommendation_rank=f"if({is_offered}, {rank_expr}, NULL)"
    ).drop("rivals", "own")


def select_top_offers(
    scores: DataFrame,
    keys: Sequence[str],
    score_col: str,
    top_n: int,
    tie_breaker: str = CATALOG_ORDER,
) -> DataFrame:
    """Return the ``top_n`` highest-scoring unheld products per key, with a 1-based ``recommendation_rank``."""
    rank_expr = f"row_number() {window_clause(keys, f'{to_fixed_point(score_col)} DESC, {tie_breaker}')}"
    return with_columns(
        scores.filter("has_product = 0"), recommendation_rank=rank_expr
    ).filter(f"recommendation_rank <= {top_n}")


def select_top_offers_per_model(
    scores: DataFrame,
    keys: Sequence[str],
    model_score_cols: Mapping[str, str],
    top_n: int,
) -> DataFrame:
    """``top_offers`` under several score columns in one pass; adds ``model_name`` and ``recommendation_score``."""
    model_rows = inline_rows(
        {"model_name": literal(name), "recommendation_score": score_col}
        for name, score_col in model_score_cols.items()
    )
    return select_top_offers(
        scores.selectExpr("*", model_rows),
        [*keys, "model_name"],
        "recommendation_score",
        top_n,
    )


def with_ranks(
    scores: DataFrame,
    keys: Sequence[str],
    rank_to_score_col: Mapping[str, str],
    top_n: int,
    tie_breaker: str = CATALOG_ORDER,
) -> DataFrame:
    """Add a rank column per score without dropping rows. Ranks are null for held products and beyond ``top_n``."""
    rank_exprs = {
        name: f"row_number() {window_clause(keys, f'has_product, {to_fixed_point(score_col)} DESC, {tie_breaker}')}"
        for name, score_col in rank_to_score_col.items()
    }
    top_n_exprs = {
        name: f"if(has_product = 0 AND {name} <= {top_n}, {name}, NULL)"
        for name in rank_to_score_col
    }
    return with_columns(with_columns(scores, rank_exprs), top_n_exprs)
