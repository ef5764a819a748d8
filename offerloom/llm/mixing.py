"""Source mixing to target weights using Poisson resampling.

A source's sampling rate is the expected number of copies per document needed to reach the source's target share.
Each document's copy count is drawn from a Poisson distribution with that mean, by inverse transform sampling on the
row hash. Documents are sampled independently, and a retried task produces the same copies.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from offerloom.functions.sql import (
    with_columns,
    case_when,
    literal,
    named,
    select_columns,
)
from offerloom.llm.replicas import RowHasher, replicate_rows
from offerloom.operators.lookup import SkewAwareLookup
from offerloom.operators.ordering import window_clause
from offerloom.runtime import materialize

# A Poisson count falls more than this many standard deviations from its mean with probability below 1e-20.
POISSON_TAIL_STDDEVS = 12


@dataclass(frozen=True)
class MixtureConfig:
    """Target mixture: each source's share of the characters, and the output size in ``epochs`` of the corpus.

    ``weights`` maps sources to shares, with ``None`` as the key for the null source. Unlisted sources are excluded,
    and the weights of the sources present are normalised to sum to 1. Without ``weights``, a source's share is
    proportional to its size raised to the power ``smoothing``: 1 keeps the natural shares and 0 makes them uniform.
    """

    weights: Mapping[str | None, float] | None = None
    smoothing: float = 0.5
    epochs: float = 1.0
    seed: int = 1

    def __post_init__(self):
        if not all(
            math.isfinite(value) and value >= 0
            for value in (self.epochs, *(self.weights or {}).values())
        ):
            raise ValueError("weights and epochs must be finite and not negative")


def compute_source_rates(
    docs: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Return ``n_docs``, ``size``, ``target_share`` and the sampling ``rate`` for each ``source``.

    A document's size is its character count plus one for the end of the document, so a source with only null or empty
    texts still has a rate.
    """
    if config.weights is None:
        weight_expr = f"pow(size, {literal(float(config.smoothing))})"
    else:
        weight_cases = (
            (f"source <=> {literal(name)}", literal(float(value)))
            for name, value in config.weights.items()
        )
        weight_expr = case_when(weight_cases, "0D")
    sizes = docs.groupBy("source").agg(
        *named(n_docs="count(*)", size="sum(coalesce(length(text), 0) + 1L)")
    )
    sources = materialize(with_columns(sizes, weight=weight_expr))
    corpus_size, total_weight = sources.agg(F.sum("size"), F.sum("weight")).first()
    share_expr = f"round(weight / {literal(total_weight or 1.0)}, 12)"
    rate_expr = (
        f"{share_expr} * {literal(float(config.epochs * (corpus_size or 0)))} / size"
    )
    return select_columns(
        sources, "source", "n_docs", "size", target_share=share_expr, rate=rate_expr
    )


def mix_sources(
    docs: DataFrame, config: MixtureConfig = MixtureConfig(), with_order: bool = True
) -> DataFrame:
    """Resample ``docs`` to the target mixture, adding a zero-based ``copy_no`` and sorting by a random ``shuffle_key``.

    The output is globally sorted, even when ``with_order`` is false and those two columns are omitted. Null is treated
    as a separate source, and duplicate rows and ids are sampled independently. The result is empty if the input is
    empty or no source has a positive weight.
    """
    rates = compute_source_rates(docs, config)
    distributions = with_poisson_cdf(
        select_columns(rates, "rate", "n_docs", source="struct(source)")
    )
    hashed = with_columns(
        RowHasher(docs, config.seed).table("struct(*)"),
        source="struct(payload.source AS source)",
    )
    uniform_expr = f"(shiftrightunsigned(row_hash, 12) + 0.5D) / {2**52}D"
    hashed = with_columns(
        SkewAwareLookup(distributions, ["source"], "n_docs").attach(hashed),
        luck=uniform_expr,
    )
    with_copy_counts = select_columns(
        hashed, "payload", "row_hash", copies=poisson_quantile("luck")
    )
    replicated = replicate_rows(
        with_copy_counts, rates.agg(F.max("rate")).first()[0] or 0
    )
    keyed = select_columns(
        replicated,
        "payload",
        "copy_no",
        shuffle_key="shiftrightunsigned(xxhash64(row_hash, copy_no), 1)",
    )

    # The keys are uniform, so equal-width range partitions give a global sort without the sampling pass of ``orderBy``.
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = keyed.repartitionById(
        num_partitions,
        expr(f"int(shiftright(shiftright(shuffle_key, 32) * {num_partitions}, 31))"),
    )
    order_cols = ("copy_no", "shuffle_key") if with_order else ()
    payload_cols = (
        col("payload")[name].alias(name) for name in docs.drop(*order_cols).columns
    )
    return partitioned.sortWithinPartitions("shuffle_key").select(
        *payload_cols, *order_cols
    )


def with_poisson_cdf(rates: DataFrame) -> DataFrame:
    """Keep rows with a positive ``rate`` and add the Poisson CDF as ``cumulative``, starting at the count ``fewest``.

    Probabilities are computed in log space and only around the mean, so large rates stay fast and do not underflow.
    """
    keys = rates.columns
    half_width = f"{POISSON_TAIL_STDDEVS} * (sqrt(rate) + 2)"
    support_expr = f"explode(sequence(greatest(0, floor(rate - {half_width})), floor(rate + {half_width})))"
    counts = with_columns(rates.filter("rate > 0"), n=support_expr)
    counts = with_columns(
        counts, log_mass=f"sum(ln(rate / greatest(n, 1))) {window_clause(keys, 'n')}"
    )
    counts = with_columns(
        counts, mass=f"exp(log_mass - max(log_mass) {window_clause(keys)})"
    )
    counts = with_columns(
        counts,
        level=f"sum(mass) {window_clause(keys, 'n')} / sum(mass) {window_clause(keys)}",
    )
    return counts.groupBy(*keys).agg(
        *named(fewest="min(n)", cumulative="sort_array(collect_list(level))")
    )


def poisson_quantile(probability: str) -> str:
    """Build a SQL expression for the smallest count whose CDF reaches ``probability``, or 0 if the row has no CDF."""
    return f"coalesce(fewest + size(filter(cumulative, reached -> reached < {probability})), 0)"
