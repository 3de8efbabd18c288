"""Tests that links are deduplicated into edges in bounded tasks, even when skewed to one hub."""

from datetime import date

import pytest

from depotlens.operators.graph import reach
from depotlens.plans.graph import metrics
from depotlens.plans.warehouse import stages, tables
from depotlens.runtime import parallel
from tests.support import assert_rows_equal, rows_of, write_archive

ROWS_PER_TASK = 200
# Each application requires two modules of the same library.
APPS = range(1, 601)


@pytest.fixture(scope="module")
def hub_folder(tmp_path_factory):
    names = {0: "Hub"} | {n: f"App{n}" for n in APPS}
    modules = ["Hub", "Hub::Util"]
    return write_archive(
        tmp_path_factory.mktemp("hub"),
        src_auths=[(1, "ANN", "Ann")],
        src_dists=[(n, name, "1", f"{name}.tgz", 1) for n, name in names.items()],
        src_mods=[(module, "1", 0) for module in modules],
        src_uploads=[(1, "Hub", "1", "ANN", "Hub.tgz", 86400)],
        src_meta_dependency=[
            (f"ANN/App{n}.tgz", module, "0", "runtime", None)
            for n in APPS
            for module in modules
        ],
    )


@pytest.fixture
def edges_per_task(monkeypatch):
    """Record the number of deduplicated edges in each partition of the closure's input."""
    monkeypatch.setattr(parallel, "ROWS_PER_TASK", ROWS_PER_TASK)
    original_reachability = reach.reachability
    partition_sizes = []

    def reachability_spy(edges):
        counts_df = (
            edges.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
        partition_sizes.extend(count for _, count in rows_of(counts_df))
        return original_reachability(edges)

    monkeypatch.setattr(reach, "reachability", reachability_spy)
    return partition_sizes


def test_neglected_hubs_bounds_edges_per_task(spark, hub_folder, edges_per_task):
    hubs_df = metrics.neglected_hubs(spark, hub_folder)
    assert_rows_equal(hubs_df, [("Hub", "ANN", len(APPS), date(1970, 1, 2), 0)])
    assert max(edges_per_task) <= ROWS_PER_TASK


def test_weight_bounds_edges_per_task(spark, hub_folder, edges_per_task):
    assert_rows_equal(
        metrics.weight(spark, hub_folder), [("Hub", 1), *((f"App{n}", 2) for n in APPS)]
    )
    assert max(edges_per_task) <= ROWS_PER_TASK


def test_apply_graph_metrics_bounds_edges_per_task(spark, hub_folder, edges_per_task):
    expected = [("Hub", 1, len(APPS)), *((f"App{n}", 2, 0) for n in APPS)]
    assert_rows_equal(stages.apply_graph_metrics(spark, hub_folder), expected)
    assert max(edges_per_task) <= ROWS_PER_TASK


def test_build_distribution_bounds_edges_per_task(spark, hub_folder, edges_per_task):
    distribution_df = tables.build_distribution(spark, hub_folder)
    expected = sorted([("Hub", 1, len(APPS)), *((f"App{n}", 2, 0) for n in APPS)])
    assert (
        rows_of(distribution_df.select("distribution", "weight", "volatility"))
        == expected
    )
    assert max(edges_per_task) <= ROWS_PER_TASK
