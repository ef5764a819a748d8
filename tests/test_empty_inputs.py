"""Empty inputs produce empty results or zero counts instead of raising errors."""

import pytest

from offerloom.jobs.campaigns import campaign_list_job, offer_allocation_job
from offerloom.jobs.dataset_acceptance import dataset_acceptance_job
from offerloom.jobs.feature_drift import feature_drift_job
from offerloom.jobs.model_transfer import model_transfer_job
from offerloom.jobs.offer_refresh import monthly_offer_refresh
from offerloom.jobs.prepared_inputs import prepared_customer_snapshot
from offerloom.plans.learning.queries import signal_ranking_quality, split_summary
from offerloom.plans.scoring.queries import product_cooccurrence
from offerloom.sources.schemas import SCHEMAS
from offerloom.streaming.daily_funnel import stream_daily_funnel
from offerloom.streaming.live_offers import stream_offer_refresh
from tests import made_up_bank

QUERIES = [
    product_cooccurrence,
    split_summary,
    signal_ranking_quality,
    monthly_offer_refresh,
    campaign_list_job,
    feature_drift_job,
    prepared_customer_snapshot,
    stream_daily_funnel,
    stream_offer_refresh,
]


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    return made_up_bank.save(
        {name: [] for name in SCHEMAS}, tmp_path_factory.mktemp("empty")
    )


@pytest.mark.parametrize(
    "job", [offer_allocation_job, dataset_acceptance_job, model_transfer_job]
)
def test_job_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()
