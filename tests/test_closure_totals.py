"""Tests that vertex attributes are hash-joined to closure pairs and aggregated in bounded tasks."""

from depotlens.operators.graph.nearest import find_nearest_target
from depotlens.operators.graph.reach import Reachability
from tests.support import assert_rows_equal, create_df
from tests.test_large_closures import (
    EDGE_SCHEMA,
    EDGES,
    DISTANCES,
    get_executed_plan,
    lower_size_thresholds,
)


def assert_repartitioned_hash_join(df):
    assert "ShuffledHashJoin" in get_executed_plan(
        df
    ) and "REPARTITION_BY_NUM" in get_executed_plan(df)


def test_totals_use_repartitioned_hash_join(spark, monkeypatch):
    lower_size_thresholds(monkeypatch)
    attributes_df = create_df(
        spark,
        [(v, v, str(v)) for v in DISTANCES],
        "id bigint, size bigint, least string",
    )
    totals_df = Reachability.of(create_df(spark, EDGES, EDGE_SCHEMA)).totals(
        attributes_df, {"size": "sum", "least": "min"}
    )
    assert_repartitioned_hash_join(totals_df)
    assert_rows_equal(
        totals_df, [(v, sum(ids), min(map(str, ids))) for v, ids in DISTANCES.items()]
    )


def test_nearest_target_uses_repartitioned_hash_join(spark, monkeypatch):
    lower_size_thresholds(monkeypatch)
    targets_df = create_df(spark, [(9, "nine")], "id bigint, name string")
    nearest_df = find_nearest_target(targets_df, create_df(spark, EDGES, EDGE_SCHEMA))
    assert_repartitioned_hash_join(nearest_df)
    assert_rows_equal(
        nearest_df,
        [
            (v, distances[9], "nine", 9)
            for v, distances in DISTANCES.items()
            if 9 in distances
        ],
    )
