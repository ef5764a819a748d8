"""Campaign contact lists and offer allocation under per-product capacity limits."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from offerloom.catalog import CUSTOMER_PRODUCT_KEY, PRODUCTS
from offerloom.functions.arithmetic import to_fixed_point, indicator, total
from offerloom.functions.sql import (
    constant_array,
    with_columns,
    case_when,
    named,
    select_columns,
)
from offerloom.operators.ordering import (
    get_nth_per_group,
    with_running_totals,
    with_range_buckets,
)
from offerloom.operators.reshape import (
    SLOTS,
    aggregate_packed,
    pack,
    pack_by_product,
    pack_by_slot,
    unpack,
)
from offerloom.runtime import materialize

CANDIDATES_PER_LOT = 65_536

_NEGATED_SCORE = f"-{to_fixed_point('hybrid_score')}"


def contact_lists(scores: DataFrame, pairs: DataFrame) -> DataFrame:
    """Rank each product's non-holders by descending score, with a running count of the conversions in ``pairs``."""
    eligible = select_columns(
        scores.filter("has_product = 0"),
        *CUSTOMER_PRODUCT_KEY,
        "hybrid_score",
        shortfall=_NEGATED_SCORE,
    )
    labelled = eligible.join(
        with_columns(pairs, converted="1"), CUSTOMER_PRODUCT_KEY, "left"
    ).fillna(0, "converted")
    bucketed = with_range_buckets(
        materialize(labelled), ["product_code", "shortfall", "customer_id"]
    )
    running_total_exprs = {"list_rank": "1", "conversions_reached": "converted"}
    ranked = with_running_totals(
        bucketed, ["product_code"], "shortfall, customer_id", running_total_exprs
    )
    # One row per product, so this is small enough to broadcast.
    product_totals = bucketed.groupBy("product_code").agg(
        *named(size="count(*)", conversions="sum(converted)")
    )
    share_expr = "try_divide(conversions_reached, conversions)"
    return select_columns(
        ranked.join(broadcast(product_totals), "product_code"),
        *("product_code", "customer_id", "hybrid_score", "list_rank"),
        decile="int(1 + 10 * (list_rank - 1) DIV size)",
        converted="converted",
        conversions_reached="conversions_reached",
        captured_share=share_expr,
        lift=f"{share_expr} / (list_rank / size)",
    )


def gains(ranked_contacts: DataFrame) -> DataFrame:
    """Return customer and conversion counts, cumulative gain and cumulative lift per product and decile."""
    decile_exprs = {
        "customers": "count(*)",
        "conversions": "sum(converted)",
        "conversion_rate": "avg(converted)",
    }
    cumulative_exprs = {
        name: f"max_by({name}, list_rank)" for name in ("captured_share", "lift")
    }
    return ranked_contacts.groupBy("product_code", "decile").agg(
        *named(decile_exprs | cumulative_exprs)
    )


def allocate_offers(scores: DataFrame, capacities: Mapping[str, int]) -> DataFrame:
    """Greedily allocate at most one unheld product per customer, by descending score and within capacity.

    ``scores`` must be materialized. Greedy allocation is sequential, but its result is determined by each product's
    cutoff rank: every customer gets their best candidate within the cutoffs. Each iteration therefore assigns all
    customers in parallel, then tightens the cutoff of every oversubscribed product to match its capacity. Every
    iteration finalizes at least one more product.
    """
    sort_keys = ["shortfall", *CUSTOMER_PRODUCT_KEY]
    candidates = select_columns(
        scores.filter("has_product = 0"),
        *CUSTOMER_PRODUCT_KEY,
        "hybrid_score",
        shortfall=_NEGATED_SCORE,
    )
    ranked = with_running_totals(
        with_range_buckets(candidates, sort_keys),
        [],
        ", ".join(sort_keys),
        {"turns": "1"},
    )
    customers = materialize(
        pack(ranked, ["customer_id"], ["turns", "hybrid_score"], fill="NULL")
    )

    cutoff_ranks = {
        slot: 0 for slot, code in enumerate(PRODUCTS) if not capacities[code]
    }
    capacity_expr = f"{constant_array(capacities[code] for code in PRODUCTS)}[slot]"
    while True:
        best_offers = _with_best_available_offer(customers, cutoff_ranks)
        assigned = select_columns(
            best_offers.filter("turn IS NOT NULL"),
            "slot",
            "turn",
            lot=f"turn DIV {CANDIDATES_PER_LOT}",
        )
        oversubscribed = (
            get_nth_per_group(assigned, "slot", "turn", capacity_expr)
            .filter(f"group_size > {capacity_expr}")
            .collect()
        )
        if not oversubscribed:
            break
        cutoff_ranks |= {row.slot: row.turn for row in oversubscribed}

    status_cases = [("turn IS NOT NULL", "'offered'"), ("turns IS NULL", "'holds_all'")]
    return select_columns(
        scores.select("customer_id")
        .distinct()
        .join(best_offers, "customer_id", "left"),
        "customer_id",
        status=case_when(status_cases, "'no_capacity'"),
        product_code=f"get({constant_array(PRODUCTS)}, slot)",
        hybrid_score="get(hybrid_score, slot)",
        preference_rank=f"nullif({total(indicator(f'turns[{slot}] <= turn') for slot in SLOTS)}, 0)",
    )


def _with_best_available_offer(
    customers: DataFrame, cutoff_ranks: Mapping[int, int]
) -> DataFrame:
    """Add the global rank (``turn``) and product ``slot`` of each customer's best candidate within the cutoffs."""

    def eligible_rank_expr(slot: int) -> str:
        rank_expr = f"turns[{slot}]"
        return (
            f"if({rank_expr} <= {cutoff_ranks[slot]}, {rank_expr}, NULL)"
            if slot in cutoff_ranks
            else rank_expr
        )

    best_offers = with_columns(
        customers, turn=f"array_min({pack_by_slot(eligible_rank_expr)})"
    )
    return with_columns(
        best_offers,
        slot=case_when((f"turns[{slot}] = turn", str(slot)) for slot in SLOTS),
    )


def capacity_use(
    scores: DataFrame, allocation: DataFrame, capacities: Mapping[str, int]
) -> DataFrame:
    """Return each product's capacity, candidate count, number of offers granted and lowest granted score."""

    def build_agg_exprs(filter_clause: str) -> dict[str, str]:
        count_exprs = {
            "candidates": f"count_if(granted IS NULL) {filter_clause}",
            "offers_granted": f"count(granted) {filter_clause}",
        }
        return count_exprs | {"lowest_granted_score": f"min(granted) {filter_clause}"}

    candidates = select_columns(
        scores.filter("has_product = 0"), "product_code", granted="double(NULL)"
    )
    combined = candidates.union(
        select_columns(
            allocation.filter("status = 'offered'"),
            "product_code",
            granted="hybrid_score",
        )
    )
    capacity_expr = pack_by_product(lambda code: f"{capacities[code]}L")
    return unpack(
        with_columns(
            aggregate_packed(combined, [], build_agg_exprs, fill="NULL"),
            capacity=capacity_expr,
        )
    )
