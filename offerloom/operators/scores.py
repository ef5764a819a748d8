"""Baseline and hybrid rule-based recommenders, with recommendation reasons."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from offerloom import presets
from offerloom.catalog import CUSTOMER_MONTH_KEY, CUSTOMER_MONTH_PRODUCT_KEY, PRODUCTS
from offerloom.functions.arithmetic import (
    to_fixed_point,
    meets_threshold,
    zero_if_held,
    weighted_sum,
)
from offerloom.functions.sql import (
    with_columns,
    case_when,
    literal,
    select_columns,
    struct_of,
)
from offerloom.operators import cooccurrence, segments
from offerloom.operators.cooccurrence import HoldingPatterns
from offerloom.operators.ranking import ALPHABETICAL_ORDER, select_top_offers
from offerloom.operators.reshape import pack, pack_by_slot, unpack
from offerloom.operators.signals import (
    BASELINE_SIGNALS,
    PRODUCT_SIGNALS,
    get_signal_measures,
    build_normalised_signals,
    profile_fit_expr,
    compute_monthly_signals,
    compute_global_signals,
)
from offerloom.operators.spine import RULE_PROFILE_COLUMNS
from offerloom.runtime import background, materialize

_COMMON_COLUMNS = (*CUSTOMER_MONTH_KEY, "has_product", "propensity_score")
_BASELINE_COLUMNS = (*_COMMON_COLUMNS, *get_signal_measures(BASELINE_SIGNALS))
_HYBRID_COLUMNS = (
    *_COMMON_COLUMNS,
    *get_signal_measures(PRODUCT_SIGNALS),
    "segment_key",
    "portfolio",
    "is_first_month",
)

# Customer-month columns read by either recommender.
SCORING_COLUMNS = tuple(
    dict.fromkeys([*_BASELINE_COLUMNS, *_HYBRID_COLUMNS, *RULE_PROFILE_COLUMNS])
)

_PROPENSITY = "coalesce(propensity_score, 0D)"


def reason(labels: Mapping[str, Mapping[float, str]], held_reason: str) -> str:
    """Build the recommendation reason expression by concatenating the labels of signals that meet a threshold."""

    def label_expr(signal: str) -> str:
        thresholds = sorted(labels[signal].items(), reverse=True)
        return case_when(
            (meets_threshold(signal, threshold), literal(label))
            for threshold, label in thresholds
        )

    matched_labels = (
        f"nullif(concat_ws('; ', {', '.join(map(label_expr, labels))}), '')"
    )
    return f"if(has_product = 1, {literal(held_reason)}, coalesce({matched_labels}, {literal(presets.NEUTRAL_REASON)}))"


def baseline_scores(months: DataFrame) -> DataFrame:
    """Compute a weighted sum of propensity, behaviour and profile fit, with behaviour scaled across all months."""
    months = materialize(
        select_columns(
            months, *_BASELINE_COLUMNS, profile_fit_score=profile_fit_expr("baseline")
        )
    )
    score_expr = weighted_sum(
        {
            f"coalesce({signal}, 0D)": weight
            for signal, weight in presets.BASELINE_BLEND_WEIGHTS.items()
        }
    )
    return select_columns(
        with_columns(
            compute_global_signals(months, BASELINE_SIGNALS), raw_score=score_expr
        ),
        *CUSTOMER_MONTH_PRODUCT_KEY,
        "has_product",
        "propensity_score",
        *BASELINE_SIGNALS,
        "profile_fit_score",
        "raw_score",
        recommendation_score=zero_if_held("raw_score"),
        recommendation_reason=reason(
            presets.BASELINE_REASONS, presets.BASELINE_HELD_REASON
        ),
    )


@dataclass(frozen=True)
class HybridScoring:
    """Hybrid scores and the population statistics used to compute them."""

    scores: DataFrame
    months: DataFrame
    history: DataFrame
    segment_counts: DataFrame

    def product_pairs(self) -> DataFrame:
        return cooccurrence.product_pairs(self.history)

    def segment_rates(self) -> DataFrame:
        return segments.segment_rates(self.segment_counts)


def hybrid_scoring(
    months: DataFrame, history: DataFrame | None = None, carried: Sequence[str] = ()
) -> HybridScoring:
    """Compute a weighted sum of six signals: the customer-level signals, segment affinity and product co-occurrence.

    Base rates and co-occurrence are aggregated over all months. To score a subset of months, pass the full holdings
    as ``history``. The ``carried`` columns of ``months`` are passed through to the scores.
    """
    with background(months.sparkSession) as submit:
        patterns_future = (
            None if history is None else submit(HoldingPatterns.of, history)
        )
        months = materialize(
            select_columns(
                months,
                *_HYBRID_COLUMNS,
                *carried,
                profile_fit_score=profile_fit_expr("hybrid"),
            )
        )
        patterns_future = patterns_future or submit(HoldingPatterns.of, months)
        segment_lookup = segments.build_segment_lookup(months)
    patterns = patterns_future.result()
    scored_df = cooccurrence.with_cooccurrence(
        segments.with_affinity(months, segment_lookup, patterns.base_rates), patterns
    )
    signals_df = compute_monthly_signals(
        scored_df,
        PRODUCT_SIGNALS
        | build_normalised_signals("segment_affinity_score", "cooccurrence_score"),
    )
    signals_df = with_columns(
        with_columns(signals_df, propensity_score=_PROPENSITY),
        digital_txn_score=weighted_sum(presets.DIGITAL_TXN_BLEND_WEIGHTS),
        hybrid_raw_score=weighted_sum(presets.HYBRID_BLEND_WEIGHTS),
    )
    scores_df = select_columns(
        signals_df,
        *CUSTOMER_MONTH_PRODUCT_KEY,
        *carried,
        "has_product",
        *presets.SIGNALS,
        "digital_txn_score",
        "hybrid_raw_score",
        hybrid_score=zero_if_held("hybrid_raw_score"),
        recommendation_reason=reason(presets.HYBRID_REASONS, presets.HELD_REASON),
    )
    return HybridScoring(
        scores_df, months, months if history is None else history, segment_lookup.table
    )


def pack_scores(scores_df: DataFrame, measures: Iterable[str]) -> DataFrame:
    """Pack scores into one row per customer and month, replacing nulls with 0."""
    return pack(scores_df, CUSTOMER_MONTH_KEY, list(measures))


def select_propensity_offers(months: DataFrame, top_n: int) -> DataFrame:
    """Select the top offers by propensity alone, treating nulls as 0 and breaking ties alphabetically."""
    propensity_df = with_columns(unpack(months), propensity_score=_PROPENSITY)
    return select_top_offers(
        propensity_df, CUSTOMER_MONTH_KEY, "propensity_score", top_n, ALPHABETICAL_ORDER
    )


def baseline_offers(scores_df: DataFrame, top_n: int) -> DataFrame:
    """Select the top offers by baseline score, breaking ties by catalog order."""
    return select_top_offers(
        scores_df, CUSTOMER_MONTH_KEY, "recommendation_score", top_n
    )


def hybrid_offers(scores_df: DataFrame, top_n: int) -> DataFrame:
    """Select the top offers by hybrid score, breaking ties alphabetically."""
    return select_top_offers(
        scores_df, CUSTOMER_MONTH_KEY, "hybrid_score", top_n, ALPHABETICAL_ORDER
    )


def build_candidate_lists(scores_df: DataFrame) -> DataFrame:
    """Return one row per customer and month with all unheld products as ``candidates``, in ``hybrid_offers`` order."""

    def entry_expr(slot: int) -> str:
        score = f"hybrid_score[{slot}]"
        sort_fields = {
            "held": f"has_product[{slot}]",
            "order": f"-{to_fixed_point(score)}",
            "code": literal(PRODUCTS[slot]),
        }
        return struct_of(sort_fields | {"score": score})

    candidate = struct_of(
        {
            "product_code": "entry.code",
            "hybrid_score": "entry.score",
            "original_rank": "place + 1",
        }
    )
    ranked = f"transform(filter(sort_array({pack_by_slot(entry_expr)}), entry -> entry.held = 0), (entry, place) -> {candidate})"
    return select_columns(
        pack_scores(scores_df, ["has_product", "hybrid_score"]),
        *CUSTOMER_MONTH_KEY,
        candidates=ranked,
    )


def explode_offers(offer_lists_df: DataFrame) -> DataFrame:
    """Explode the ``offers`` array into one row per offer, with its ``recommendation_rank``."""
    exploded_df = offer_lists_df.selectExpr("*", "posexplode(offers) AS (place, offer)")
    return exploded_df.selectExpr(
        "* EXCEPT (offers, place, offer)", "place + 1 AS recommendation_rank", "offer.*"
    )
