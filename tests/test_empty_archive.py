"""On an empty archive, iterative jobs terminate and fixed-size reports still return their rows."""

import pytest

from depotlens.learning.rating import predict_rating
from depotlens.plans.archive import Archive
from depotlens.plans.graph import metrics, structure
from depotlens.plans.history.mirrors import plan_minimal_mirror
from depotlens.plans.ingest.loading import source_age
from depotlens.plans.quality.merge_audits import coverage_report
from depotlens.plans.quality.source_checks import check_not_null
from depotlens.plans.reports.likeness import duplicate_tickets
from depotlens.plans.reports.summaries import namespace_license_rollup
from depotlens.plans.warehouse.build import build_warehouse
from depotlens.streaming.uploads import stream_upload_bursts
from tests.support import rows_of, write_archive

FIXED_SIZE_REPORTS = [
    build_warehouse,
    check_not_null,
    coverage_report,
    namespace_license_rollup,
    source_age,
]
EMPTY_RESULT_JOBS = [
    stream_upload_bursts,
    plan_minimal_mirror,
    metrics.heaviest_distributions,
    metrics.dependency_rank,
    metrics.approx_graph_metrics,
    structure.build_order,
    structure.dependency_communities,
    structure.ecosystem_components,
    duplicate_tickets,
    predict_rating,
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_archive(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def results(spark, background, folder):
    archive = Archive.open(spark, folder)
    jobs = FIXED_SIZE_REPORTS + EMPTY_RESULT_JOBS
    return {
        job: background(lambda job=job: rows_of(job(spark, archive))) for job in jobs
    }


@pytest.mark.parametrize("job", EMPTY_RESULT_JOBS)
def test_job_returns_no_rows_for_empty_archive(results, job):
    assert results[job].result() == []
