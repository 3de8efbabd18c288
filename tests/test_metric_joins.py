"""Weight and volatility metrics are joined with a bounded number of rows per task."""

import pytest

from depotlens.operators.keyed import left_join_by_key
from depotlens.plans.archive import Archive
from depotlens.plans.warehouse.assembly import distribution_table
from depotlens.runtime import parallel
from tests.support import assert_rows_equal, create_df, rows_of, write_archive

ROWS_PER_TASK = 100
APPS = range(1, 601)


@pytest.fixture(scope="module")
def unbroadcast(spark):
    """Return a session with auto-broadcast disabled, so small tables are joined like large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="module")
def hub(unbroadcast, tmp_path_factory):
    names = {0: "Hub"} | {n: f"App{n}" for n in APPS}
    folder = write_archive(
        tmp_path_factory.mktemp("hub"),
        src_auths=[(1, "ANN", "Ann")],
        src_dists=[(n, name, "1", f"{name}.tgz", 1) for n, name in names.items()],
        src_mods=[("Hub", "1", 0)],
        src_meta_dependency=[
            (f"ANN/App{n}.tgz", "Hub", "0", "runtime", None) for n in APPS
        ],
    )
    return Archive.open(unbroadcast, folder)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_hub_requirements_are_joined_without_sorting(hub):
    assert "Sort [module" not in get_executed_plan(hub.links)
    assert_rows_equal(hub.links.select("src", "dst"), [(n, 0) for n in APPS])


def test_metric_join_bounds_partition_size_without_sort_or_aggregate(hub, monkeypatch):
    monkeypatch.setattr(parallel, "ROWS_PER_TASK", ROWS_PER_TASK)
    df = distribution_table(hub)
    rows = rows_of(
        df.selectExpr("distribution", "weight", "volatility", "spark_partition_id()")
    )
    expected = [("Hub", 1, len(APPS)), *((f"App{n}", 2, 0) for n in APPS)]
    assert_rows_equal([row[:3] for row in rows], expected)
    partition_ids = [row[3] for row in rows]
    assert max(map(partition_ids.count, set(partition_ids))) < 1.5 * ROWS_PER_TASK
    assert "Sort" not in get_executed_plan(df) and "Aggregate" not in get_executed_plan(
        df
    )


@pytest.mark.parametrize("count", [0, 3 * parallel.ROWS_PER_TASK])
def test_left_join_preserves_duplicate_null_and_unmatched_keys(unbroadcast, count):
    left_df = create_df(unbroadcast, [(1,), (1,), (2,), (3,), (None,)], "id bigint")
    names_df = create_df(
        unbroadcast, [(1, "a"), (4, "d"), (None, "n")], "id bigint, name string"
    )
    sizes_df = create_df(unbroadcast, [(1, 10), (2, 20)], "id bigint, size bigint")
    expected = [
        (1, "a", 10),
        (1, "a", 10),
        (2, None, 20),
        (3, None, None),
        (None, None, None),
    ]
    assert_rows_equal(
        left_join_by_key(left_df, "id", count, names_df, sizes_df), expected
    )
