"""Product holding rates and co-occurrence statistics.

A customer's *portfolio* is the set of products held in any month. Pairs are counted with bitmask tests on that set,
which avoids exploding each customer into one row per product pair.
"""

from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame

from offerloom.catalog import PRODUCTS
from offerloom.functions.arithmetic import safe_divide, weighted_sum
from offerloom.functions.sql import (
    with_columns,
    literal,
    named,
    select_columns,
    inline_rows,
)
from offerloom.operators.ordering import window_clause
from offerloom.operators.reshape import (
    SLOTS,
    bitmask_contains,
    pack_by_slot,
    product_bitmask,
)

_HELD_PRODUCTS_MASK = product_bitmask(f"has_product[{slot}]" for slot in SLOTS)


def with_portfolio(customer_months: DataFrame) -> DataFrame:
    """Add the ``portfolio`` bitmask and an ``is_first_month`` flag used to count each customer once."""
    customer_window = window_clause(["customer_id"])
    is_first = f"month_period = min(month_period) {customer_window}"
    return with_columns(
        customer_months,
        portfolio=f"bit_or({_HELD_PRODUCTS_MASK}) {customer_window}",
        is_first_month=is_first,
    )


def with_monthly_portfolio(customer_months: DataFrame) -> DataFrame:
    """Add a ``portfolio`` limited to each row's month, for scoring months independently."""
    return with_columns(
        customer_months, portfolio=_HELD_PRODUCTS_MASK, is_first_month="true"
    )


def _count_product_pairs(customer_months: DataFrame) -> DataFrame:
    """Count the holders of every ordered product pair in a single aggregation over all customer-months."""

    def holders_column(*slots: int) -> str:
        return f"holders_{sum(1 << slot for slot in set(slots))}"

    pairs = list(product(SLOTS, SLOTS))
    pair_masks = {holders_column(a, b): (1 << a) | (1 << b) for a, b in pairs}
    counts = {
        name: f"count_if(is_first_month AND (portfolio & {mask}) = {mask})"
        for name, mask in pair_masks.items()
    }
    rates = {
        f"rate_{slot}": f"coalesce(avg(has_product[{slot}]), 0D)" for slot in SLOTS
    }
    pair_rows = inline_rows(
        {
            "candidate_product": literal(PRODUCTS[candidate]),
            "context_product": literal(PRODUCTS[context]),
            "candidate_base_rate": f"rate_{candidate}",
            "candidate_holders": holders_column(candidate),
            "context_holders": holders_column(context),
            "both_holders": holders_column(candidate, context),
        }
        for candidate, context in pairs
    )
    totals = customer_months.agg(
        *named(counts | rates, customers="count_if(is_first_month)")
    )
    probability = f"if(candidate_product = context_product, 0D, {safe_divide('both_holders', 'context_holders')})"
    return with_columns(
        totals.selectExpr("customers", pair_rows), conditional_probability=probability
    )


def product_pairs(customer_months: DataFrame) -> DataFrame:
    """Return the conditional probability P(candidate | context) and the lift for every ordered product pair."""
    columns = (
        "candidate_product",
        "context_product",
        "context_holders",
        "both_holders",
        "conditional_probability",
    )
    lift = safe_divide(
        "conditional_probability", "try_divide(candidate_holders, customers)"
    )
    return select_columns(_count_product_pairs(customer_months), *columns, lift=lift)


@dataclass(frozen=True)
class HoldingPatterns:
    """Product holding statistics across all customers and months.

    ``base_rates`` lists, per slot, the share of customer-months in which the product is held. ``given`` maps each
    (candidate, context) pair to its conditional probability.
    """

    base_rates: list[float]
    given: dict[tuple[str, str], float]

    @classmethod
    def of(cls, customer_months: DataFrame) -> "HoldingPatterns":
        pairs = {
            (row.candidate_product, row.context_product): row
            for row in _count_product_pairs(customer_months).collect()
        }
        base_rates = [pairs[code, code].candidate_base_rate for code in PRODUCTS]
        return cls(
            base_rates,
            {pair: row.conditional_probability for pair, row in pairs.items()},
        )


def with_cooccurrence(
    customer_months: DataFrame, patterns: HoldingPatterns
) -> DataFrame:
    """Add packed ``cooccurrence_score``: each product's conditional probability, averaged over the portfolio.

    Falls back to the product's base rate when the portfolio is empty.
    """

    def score_expr(slot: int) -> str:
        weights = {
            bitmask_contains("portfolio", context): patterns.given[
                PRODUCTS[slot], PRODUCTS[context]
            ]
            for context in SLOTS
        }
        return f"if(portfolio = 0, {literal(patterns.base_rates[slot])}, {weighted_sum(weights)} / bit_count(portfolio))"

    return with_columns(customer_months, cooccurrence_score=pack_by_slot(score_expr))
