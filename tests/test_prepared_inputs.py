"""Tests that prepared inputs give the same results without shuffling by customer or scanning other months."""

import re
import shutil

import pytest

from offerloom import InputError, Settings
from offerloom.cli import main
from offerloom.jobs import prepared_inputs
from offerloom.plans import lookalikes
from offerloom.sources.inputs import Inputs
from offerloom.streaming.current_holdings import stream_current_holdings


@pytest.fixture(scope="module")
def prepared(spark, bank_dir, tmp_path_factory) -> Inputs:
    """Return inputs backed by a copy of the prepared directory that is not registered in any catalog."""
    base_dir = tmp_path_factory.mktemp("prepared")
    main(
        [
            "prepare-inputs",
            "--input-dir",
            bank_dir,
            "--output-dir",
            str(base_dir / "first"),
            "--buckets",
            "3",
        ]
    )
    return Inputs(
        spark, str(shutil.copytree(base_dir / "first", base_dir / "Zoë's copy"))
    )


def test_existing_prepared_inputs_are_not_overwritten(bank, prepared):
    with pytest.raises(InputError, match="new folder"):
        prepared_inputs.run(bank, prepared.folder)


def test_preserves_custom_columns_without_adding_missing_columns(spark, tmp_path):
    # Synthetic test data.
    (tmp_path / "product_holdings.csv").write_text("CustID,PL\n1,1\n1,0\n2,0\n")
    (tmp_path / "customer_demographics.csv").write_text("CustID,Tenure (yrs.)\n1,2.5\n")
    prepared_inputs.run(Inputs(spark, str(tmp_path)), str(tmp_path / "out"))
    snapshot_df = lookalikes.snapshot(
        Inputs(spark, str(tmp_path / "out")), Settings(own_columns=True)
    )
    actual_df = snapshot_df.select(
        "customer_id", "month_period", "has_pl", "`Tenure (yrs.)`"
    )
    assert sorted(actual_df.collect()) == [
        (1, "unknown", 1, 2.5),
        (2, "unknown", 0, None),
    ]
