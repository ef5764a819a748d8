"""Classify URLs using rules, and trust and distrust scores propagated over the host link graph.

Trust is personalised PageRank from trusted hosts (Gyöngyi et al., 2004). Distrust is the same from blocked hosts on
the reversed graph, so it reaches hosts that link to them (Krishnan and Raj, 2006). Only built-in SQL is used.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from offerloom.functions.sql import (
    with_columns,
    case_when,
    literal,
    named,
    select_columns,
    inline_rows,
    struct_of,
)
from offerloom.llm.frames import Workspace, lower_ascii
from offerloom.operators.lookup import SkewAwareLookup
from offerloom.runtime import materialize

ALLOW, BLOCK = "allow", "block"
LINKS_PER_SLICE = 100_000
# Words in a host name that make it a blocked seed: gambling, adult, drug and piracy spam.
SPAM_HOST_WORDS = (
    "bets",
    "betting",
    "casino",
    "cialis",
    "escorts",
    "pills",
    "poker",
    "porn",
    "viagra",
    "warez",
    "xxx",
)
# Captures the host of an anchor's absolute URL. Comments, scripts and nofollow/sponsored/ugc links yield no host.
LINK_TARGET_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)"
    r"""|<a(?![^<>]*\srel\s*=\s*["']?[\w\s]*\b(?:nofollow|sponsored|ugc)\b)(?=\s)[^<>]*?"""
    r"""\shref\s*=\s*["']?\s*(?:https?:)?//([^/?#\s"'<>]+)"""
)


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, applied to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class PropagationConfig:
    """Settings for trust and distrust propagation.

    Each seed starts with a score of 1. A host splits the score it receives, scaled by ``damping``, evenly among its
    neighbors. Iteration stops when each walk's residual, summed over all hosts, is at most ``tolerance`` (relative to
    one seed's score); ``most_steps`` optionally limits the number of hops from the seeds. A non-seed host is blocked if
    its distrust is at least ``least_distrust`` and exceeds its trust, so ties are allowed.
    """

    damping: float = 0.85
    most_steps: int | None = None
    tolerance: float = 1e-3
    least_distrust: float = 0.05

    def __post_init__(self):
        if self.most_steps is None and not (
            0 <= self.damping < 1 and self.tolerance > 0
        ):
            raise ValueError(
                "the walk would never end: damping must be under 1, and the tolerance positive"
            )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    seeds: DataFrame | None = None,
    config: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the host's ``trust`` and ``distrust`` per row.

    The longest matching rule applies, with block rules winning ties. If no rule matches, the host's verdict is used.
    ``seeds`` has ``host`` and ``verdict`` columns and defaults to :func:`select_seed_hosts`. A URL that is null or has
    no ``://`` gets an empty host and path, matches no rule and is allowed. A page with null HTML has no links.
    """
    urls = match_rules(pages, rules)
    with Workspace(pages.sparkSession, "hosts") as workspace:
        aggregations = named(
            n="count(*)",
            allowed=f"count_if(ruled = '{ALLOW}')",
            blocked=f"count_if(ruled = '{BLOCK}')",
        )
        host_counts = workspace.save(urls.groupBy("host").agg(*aggregations))
        host_verdicts = classify_hosts(
            extract_host_links(pages),
            select_seed_hosts(host_counts) if seeds is None else seeds,
            config,
        )
        scored_urls = SkewAwareLookup(
            host_counts.select("host", "n").join(host_verdicts, "host", "left"),
            ["host"],
            "n",
        ).attach(urls)
    return select_columns(
        scored_urls,
        "page_id",
        "host",
        "path",
        "rule",
        verdict=f"coalesce(ruled, verdict, '{ALLOW}')",
        trust="coalesce(trust, 0D)",
        distrust="coalesce(distrust, 0D)",
    )


def _host_expr(url_expr: str) -> str:
    return lower_ascii(f"coalesce(regexp_extract({url_expr}, '://([^/?#]*)', 1), '')")


def match_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, and the best matching rule's name (``rule``) and verdict (``ruled``)."""
    parsed_urls = select_columns(
        pages,
        "page_id",
        host=_host_expr("url"),
        path="coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '')",
    )
    ranked_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    match_conditions = [
        f"endswith('.' || host, {literal('.' + rule.host)}) AND startswith(path, {literal(rule.path)})"
        for rule in ranked_rules
    ]
    return with_columns(
        parsed_urls,
        rule=case_when(
            zip(match_conditions, (literal(rule.name) for rule in ranked_rules)),
            "string(NULL)",
        ),
        ruled=case_when(
            zip(match_conditions, (literal(rule.verdict) for rule in ranked_rules)),
            "string(NULL)",
        ),
    )


def select_seed_hosts(
    host_counts: DataFrame, spam_words: Sequence[str] = SPAM_HOST_WORDS
) -> DataFrame:
    """Return the seed hosts and their verdicts.

    A host is blocked if its name contains a spam word or rules block most of its pages. Otherwise, it is trusted if
    rules allow most of its pages.
    """
    spam_pattern = literal(
        rf"(^|[^a-z])({'|'.join(map(re.escape, spam_words)) or '(?!)'})([^a-z]|$)"
    )
    is_blocked = f"host RLIKE {spam_pattern} OR 2 * blocked > n"
    verdict_expr = case_when(
        [(is_blocked, literal(BLOCK)), ("2 * allowed > n", literal(ALLOW))]
    )
    return select_columns(host_counts, "host", verdict=verdict_expr).dropna()


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract distinct ``(source, target)`` host pairs from anchor tags, excluding self-links."""
    targets_expr = f"explode(array_distinct(regexp_extract_all(html, {literal(LINK_TARGET_PATTERN)}, 1)))"
    links = select_columns(
        select_columns(pages, "url", target=targets_expr),
        source=_host_expr("url"),
        target=lower_ascii("target"),
    )
    return links.filter("source != '' AND target != '' AND source != target").distinct()


def classify_hosts(
    links: DataFrame, seeds: DataFrame, config: PropagationConfig = PropagationConfig()
) -> DataFrame:
    """Return ``host``, ``trust``, ``distrust`` and ``verdict`` per seed or linked host. Seeds keep their verdicts."""
    with Workspace(links.sparkSession, "pagerank") as workspace:
        seeds = workspace.save(
            seeds.select("host", "verdict")
            .dropna()
            .groupBy("host")
            .agg(*named(kind="max(verdict)"))
        )
        scores = _propagate(
            workspace.save(links.select("source", "target").dropna().distinct()),
            seeds,
            config,
            workspace,
        )
        host_scores = scores.groupBy("host").agg(
            *named(
                trust=f"sum(if(kind = '{ALLOW}', score, 0D))",
                distrust=f"sum(if(kind = '{BLOCK}', score, 0D))",
            )
        )
        is_distrusted = f"round(distrust - trust, 9) > 0 AND round(distrust, 9) >= {literal(config.least_distrust)}"
        verdict_expr = f"coalesce(kind, if({is_distrusted}, '{BLOCK}', '{ALLOW}'))"
        return materialize(
            select_columns(
                host_scores.join(seeds, "host", "left"),
                "host",
                "trust",
                "distrust",
                verdict=verdict_expr,
            )
        )


def _propagate(
    links: DataFrame, seeds: DataFrame, config: PropagationConfig, workspace: Workspace
) -> DataFrame:
    """Propagate trust and distrust from the seeds, returning ``kind``, ``host`` and ``score``.

    Adjacency lists are built once and cached, so each iteration shuffles only scores. To limit skew, the lists of
    high-degree hosts are split into slices, and the slice is part of the join key.
    """
    directions = [
        {"kind": f"'{ALLOW}'", "host": "source", "neighbor": "target"},
        {"kind": f"'{BLOCK}'", "host": "target", "neighbor": "source"},
    ]
    edges = links.selectExpr(inline_rows(directions))
    degree_lookup = SkewAwareLookup(
        edges.groupBy("kind", "host").agg(F.count("*").alias("degree")),
        ["kind", "host"],
        "degree",
    )
    salted_edges = with_columns(
        degree_lookup.attach(edges),
        slice=f"pmod(xxhash64(neighbor), {_slice_count_expr()})",
    )
    outlinks = (
        salted_edges.groupBy("kind", "host", "slice")
        .agg(*named(neighbors="collect_list(neighbor)"))
        .persist()
    )
    try:
        return _run_random_walks(
            outlinks, degree_lookup.table, seeds, config, workspace
        )
    finally:
        outlinks.unpersist()


def _slice_count_expr() -> str:
    return f"ceil(degree / {LINKS_PER_SLICE})"


def _run_random_walks(
    outlinks: DataFrame,
    degrees: DataFrame,
    seeds: DataFrame,
    config: PropagationConfig,
    workspace: Workspace,
) -> DataFrame:
    """Run the trust and distrust walks together, propagating each host's latest score delta in each iteration.

    Once the deltas have spread, they decay at a constant rate. The rest of that geometric series is then added in one
    step (Kamvar et al., 2003), and only the signed residual is propagated. This extrapolation does not change the
    limit of the scores, and is applied only if it more than halves the total residual.
    """
    state = select_columns(degrees, "kind", "host", "degree", score="0D", gain="0D")
    contributions, decay_rates = select_columns(seeds, "kind", "host", gain="1D"), {
        ALLOW: 0.0,
        BLOCK: 0.0,
    }
    for step in count():
        previous_state = select_columns(
            state, "kind", "host", "degree", "score", gain="0D", sent="gain"
        )
        combined_df = previous_state.unionByName(
            select_columns(
                contributions,
                "kind",
                "host",
                "gain",
                degree="0L",
                score="gain",
                sent="0D",
            )
        )
        aggregations = named(
            degree="max(degree)", score="sum(score)", gain="sum(gain)", sent="sum(sent)"
        )
        observation = Observation()
        metric_columns = named(
            {kind: _progress(kind, rate) for kind, rate in decay_rates.items()}
        )
        state = workspace.save(
            combined_df.groupBy("kind", "host")
            .agg(*aggregations)
            .observe(observation, *metric_columns)
        )

        metrics = observation.get
        extrapolated_kinds = [
            kind
            for kind in decay_rates
            if config.most_steps is None
            and 2 * metrics[kind].leapt < metrics[kind].left
        ]
        if extrapolated_kinds:
            rate_expr = case_when(
                (
                    (f"kind = '{kind}'", literal(decay_rates[kind]))
                    for kind in extrapolated_kinds
                ),
                "0D",
            )
            state = with_columns(
                state,
                score=f"score + gain * {rate_expr} / (1 - {rate_expr})",
                gain=_extrapolation_residual_expr(rate_expr),
            )
        max_residual = max(
            metrics[kind].leapt if kind in extrapolated_kinds else metrics[kind].left
            for kind in decay_rates
        )
        if step == config.most_steps or max_residual <= config.tolerance:
            return with_columns(state, score="greatest(score, 0D)")

        decay_rates = {
            kind: min(max(metrics[kind].rate, 0.0), config.damping)
            for kind in decay_rates
        }
        active_hosts = with_columns(
            state.filter("degree > 0 AND gain != 0"),
            slice=f"explode(sequence(0L, {_slice_count_expr()} - 1))",
        )
        active_outlinks = active_hosts.join(outlinks, ["kind", "host", "slice"])
        contributions = select_columns(
            active_outlinks,
            "kind",
            host="explode(neighbors)",
            gain=f"{literal(config.damping)} * gain / degree",
        )


def _extrapolation_residual_expr(rate: str) -> str:
    """Return the SQL expression for a host's residual after extrapolating at ``rate``."""
    return f"try_divide(gain - {rate} * sent, 1 - {rate})"


def _progress(kind: str, rate: float) -> str:
    """Return a SQL struct of convergence metrics for one walk.

    Its fields are the total residual (``left``), the residual after extrapolating at the given rate (``leapt``) and
    the latest observed decay rate (``rate``).
    """
    sum_expr = f"coalesce(sum(if(kind = '{kind}' AND degree > 0, {{}}, 0D)), 0D)".format
    latest_rate = f"coalesce(try_divide({sum_expr('sign(sent) * gain')}, {sum_expr('abs(sent)')}), 0D)"
    extrapolated_residual = sum_expr(
        f"abs({_extrapolation_residual_expr(literal(rate))})"
    )
    return struct_of(
        {
            "left": sum_expr("abs(gain)"),
            "leapt": extrapolated_residual,
            "rate": latest_rate,
        }
    )
