"""Tests for physical plan properties that determine whether jobs scale to large, skewed inputs."""

import re

import pytest

from offerloom import Settings
from offerloom.operators import neighbors, scores, votes
from offerloom.operators.customers import deduplicate_customer_months
from offerloom.operators.transactions import build_transaction_features
from offerloom.plans import lookalikes, monthly
from offerloom.sources import schemas


@pytest.fixture
def plan(capsys):
    def get_formatted_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def _count(operator: str, plan_text: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan_text, re.MULTILINE))


def _get_scan_section(table_name: str, plan_text: str) -> str:
    [section] = [
        section
        for section in plan_text.split("\n\n")
        if f"{table_name}.parquet" in section
    ]
    return section


def test_duplicate_keys_are_dropped_before_shuffle(bank, plan):
    plan_text = plan(deduplicate_customer_months(bank.table(schemas.DEMOGRAPHICS)))
    assert plan_text.index("row_number(), 1, Partial") < plan_text.index(
        "hashpartitioning("
    )


def test_transactions_are_shuffled_once_despite_two_distinct_counts(bank, plan):
    plan_text = plan(build_transaction_features(bank.table(schemas.TRANSACTIONS)))
    assert (_count("Exchange", plan_text), _count("Expand", plan_text)) == (1, 0)
    assert "narration" not in plan_text


def test_feature_table_joins_add_no_shuffles(bank, plan):
    plan_text = plan(monthly.build_hybrid_features(bank)[0])
    # One shuffle per input, plus two to repartition the narrow holdings table by customer and back.
    assert _count("Exchange", plan_text) == len(monthly.HYBRID_INPUTS) + 2
    assert "Broadcast" not in plan_text and "adviser_notes" not in plan_text


def test_month_filter_is_pushed_down_to_event_and_profile_scans(bank, plan):
    plan_text = plan(monthly.build_hybrid_features(bank, ["2026-06"])[0])
    for table_name in (
        schemas.TRANSACTIONS,
        schemas.CLICKS,
        schemas.DEMOGRAPHICS,
        schemas.LEDGER,
    ):
        assert "EqualTo(month_period,2026-06)" in _get_scan_section(
            table_name, plan_text
        )


def test_stored_history_is_not_recomputed(bank, plan):
    for df in monthly.build_hybrid_features(bank, ["2026-06"], store_history=True):
        plan_text = plan(df)
        assert schemas.HOLDINGS not in plan_text and schemas.PROPENSITY not in plan_text


def test_snapshot_reads_only_latest_month(bank, plan):
    plan_text = plan(lookalikes.snapshot(bank))
    assert "EqualTo(snap_month,6)" in _get_scan_section(schemas.HOLDINGS, plan_text)
    assert "EqualTo(month_period,2026-06)" in _get_scan_section(
        schemas.DEMOGRAPHICS, plan_text
    )


def test_offers_avoid_cross_joins_single_partitions_and_row_wise_udfs(bank, plan):
    rule_offers_df = scores.hybrid_offers(monthly.hybrid_scores(bank), 3)
    neighbor_offers_df = lookalikes.build_macro_cluster_offers(
        lookalikes.customers(bank), Settings()
    )
    for offers_df in (rule_offers_df, neighbor_offers_df):
        assert not re.search(
            "Cartesian|NestedLoop|SinglePartition|BatchEvalPython", plan(offers_df)
        )


def test_large_group_search_is_distributed_across_all_tasks(
    spark, bank, plan, monkeypatch
):
    monkeypatch.setattr(neighbors, "SEARCHERS_PER_TILE", 20)
    edges_df = lookalikes.Base.of(
        lookalikes.customers(bank), "none", Settings()
    ).neighbors(5)
    assert _count("Exchange", plan(edges_df)) == 1
    assert (
        edges_df.selectExpr("spark_partition_id()").distinct().count()
        == spark.sparkContext.defaultParallelism
    )
    assert "partial_sum" in plan(votes.aggregate_votes(edges_df))
