"""Tests that joins in a large transitive closure bound the rows per task without losing pairs."""

import pytest

from depotlens.operators import sieve, skew
from depotlens.operators.graph import closure
from depotlens.runtime import parallel
from tests.support import assert_rows_equal, create_df, rows_of
from tests.test_hubs import compute_distances

EDGE_SCHEMA = "src bigint, dst bigint"
ROWS_PER_TASK = 400
CHAIN_EDGES = [(v, v + 1) for v in range(1200) if v % 8 < 7]
# 600 applications depend on one library, which has five dependencies of its own.
HUB_EDGES = [*((v, 0) for v in range(100, 700)), *((0, v) for v in range(1, 6))]


@pytest.fixture
def derived_per_task(monkeypatch):
    """Treat every graph as large and record the number of paths each join task produces."""
    monkeypatch.setattr(closure, "DEFER_ABOVE_EDGES", 0)
    monkeypatch.setattr(closure, "BROADCAST_RIM_PAIRS", 0)
    monkeypatch.setattr(parallel, "ROWS_PER_TASK", ROWS_PER_TASK)
    monkeypatch.setattr(skew, "GRID_SIDE", 20)
    monkeypatch.setattr(sieve, "MIN_KEYS", 0)
    original_follow = closure.Closure._follow
    partition_sizes = []

    def follow_spy(*args):
        paths_df = original_follow(*args)
        counts_df = (
            paths_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
        partition_sizes.extend(count for _, count in rows_of(counts_df))
        return paths_df

    monkeypatch.setattr(closure.Closure, "_follow", follow_spy)
    return partition_sizes


@pytest.mark.parametrize("edges", [CHAIN_EDGES, HUB_EDGES], ids=["chains", "hub"])
def test_join_output_per_task_is_bounded(spark, derived_per_task, edges):
    distances = compute_distances(edges)
    assert_rows_equal(
        closure.shortest_distances(create_df(spark, edges, EDGE_SCHEMA)).pairs(),
        [(v, node, d) for v in distances for node, d in distances[v].items() if d],
    )
    assert max(derived_per_task) <= 2 * ROWS_PER_TASK
