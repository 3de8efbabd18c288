"""Check the physical plan properties that determine whether a job scales."""

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from depotlens.operators.skew import grid_join, splittable
from depotlens.plans.archive import Archive
from depotlens.plans.quality.merge_audits import merge_losses
from depotlens.plans.reports.summaries import author_portfolio
from depotlens.plans.warehouse.stages import stage_uploads


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session that plans queries on small tables as if they were cluster-scale."""
    session = spark.newSession()
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


def get_explain_output(df):
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def has_skew_join(df):
    df.collect()
    return "skew=true" in get_explain_output(df)


def test_splittable_enables_skew_join_after_aggregation(cluster):
    df = cluster.range(0, 9000, numPartitions=4).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS key"
    )
    counts_df = df.groupBy("key").count()
    assert not has_skew_join(df.join(counts_df, "key"))
    assert has_skew_join(df.join(splittable(counts_df, "key"), "key"))


def test_grid_join_spreads_two_sided_skew_across_partitions(cluster):
    skewed_df = cluster.range(6000).selectExpr("id", "IF(id < 5000, 0, id) AS key")
    joined_df = grid_join(skewed_df.toDF("a", "key"), skewed_df.toDF("b", "key"), "key")
    partition_stats = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.expr("sum(a * b)"))
        .collect()
    )
    _, row_counts, product_sums = zip(*partition_stats)
    assert sum(row_counts) == 5000**2 + 1000 and max(row_counts) < sum(row_counts) / 3
    assert sum(product_sums) == sum(range(5000)) ** 2 + sum(
        n * n for n in range(5000, 6000)
    )


def test_edge_build_uses_skew_join_for_hub_module(cluster):
    ids_df = cluster.range(0, 6000, numPartitions=4).withColumn(
        "name", F.expr("string(id)")
    )
    archive = Archive.open(cluster, "unused").replace(
        src_auths=ids_df.selectExpr(
            "id AS auth_id", "'A' AS handle", "name AS fullname"
        ),
        src_dists=ids_df.selectExpr(
            "id AS dist_id",
            "name AS dist_name",
            "'1' AS dist_vers",
            "name AS dist_file",
            "id AS auth_id",
        ),
        src_mods=ids_df.selectExpr(
            "name AS mod_name", "'1' AS mod_vers", "id AS dist_id"
        ),
        src_meta_dependency=ids_df.selectExpr(
            "'A/' || name AS release",
            "string(IF(id % 3 = 0, 0, id - 1)) AS module",
            "'0' AS version",
            "'runtime' AS phase",
            "NULL AS core",
        ),
    )
    assert has_skew_join(archive.edges)


def test_edge_scans_prune_unused_columns(cluster, small_folder):
    plan = get_explain_output(
        Archive.open(cluster, small_folder).edges.select("src", "dst")
    )
    assert "ReadSchema: struct<release:string,module:string>" in plan
    assert "ReadSchema: struct<mod_name:string,dist_id:bigint>" in plan


def test_closed_ticket_filter_is_pushed_down(cluster, small_folder):
    plan = get_explain_output(Archive.open(cluster, small_folder).tickets)
    assert re.search(r"PushedFilters: .*Not\(In\(status", plan)


def test_uploads_are_partially_aggregated_before_single_shuffle(cluster, small_folder):
    plan = get_explain_output(stage_uploads(cluster, small_folder))
    assert "partial_min" in plan
    assert len(re.findall(r"\) Exchange", plan)) == 1


@pytest.mark.parametrize("job", [author_portfolio, merge_losses])
def test_merges_are_equi_joins_without_python_or_forced_broadcasts(
    cluster, small_folder, job
):
    assert not re.search(
        "Cartesian|Broadcast|Python", get_explain_output(job(cluster, small_folder))
    )
