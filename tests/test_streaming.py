"""Tests that streaming output matches the reference SQL across restarts, regardless of how the input is batched."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from offerloom import InputError
from offerloom.cli import main
from offerloom.sources.inputs import Inputs
from offerloom.sources.schemas import (
    CLICKS,
    CONVERSIONS,
    HOLDINGS,
    SCHEMAS,
    TRANSACTIONS,
)
from offerloom.streaming.conversion_hits import stream_conversion_hits
from offerloom.streaming.current_holdings import (
    CurrentHoldings,
    stream_current_holdings,
)
from offerloom.streaming.daily_funnel import stream_daily_funnel
from offerloom.streaming.live_offers import stream_offer_refresh
from offerloom.streaming.txn_features import stream_txn_features
from tests import made_up_bank
from tests.sql_checks import SqlResults, assert_same_rows


def test_backfill_streams_source_directory_in_place(
    spark, bank, bank_sql, out, tmp_path
):
    landing_dir = str(tmp_path / "product_holdings.parquet")
    bank.table(CurrentHoldings.source).repartition(4).write.parquet(landing_dir)
    actual_df = CurrentHoldings(out).backfill(Inputs(spark, str(tmp_path)))
    assert_same_rows(actual_df.toArrow(), bank_sql.result("stream_current_holdings"))
    assert not Path(out.path, "backfill").exists()

    # The CLI resumes from where the backfill ended.
    last_batch = CurrentHoldings(out).table.last_label()
    main(["follow-holdings", "--landing-dir", landing_dir, "--output-dir", out.path])
    assert CurrentHoldings(out).table.last_label() == last_batch
    with pytest.raises(InputError, match="use a new output folder"):
        CurrentHoldings(out).events(str(tmp_path / "elsewhere"), SCHEMAS[HOLDINGS])


def test_single_file_reruns_process_appended_rows_and_reject_truncation(
    spark, out, tmp_path
):
    def run_and_verify(name: str, transactions: list[dict]) -> None:
        input_dir = made_up_bank.save({TRANSACTIONS: transactions}, tmp_path / name)
        actual_df = stream_txn_features(spark, input_dir, out.path)
        assert_same_rows(
            actual_df.toArrow(), SqlResults(input_dir).result("txn_product_features")
        )

    rows = made_up_bank.generate_tables()[TRANSACTIONS]
    run_and_verify("first", rows[:900])
    run_and_verify("grown", rows + rows[:50])
    with pytest.raises(InputError, match="changed or removed"):
        run_and_verify("shrunk", rows)
