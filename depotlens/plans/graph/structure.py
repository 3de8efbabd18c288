"""Dependency graph structure: edges, paths, cycles and clusters."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotlens.operators.graph import closure, components, cycles, paths, propagation
from depotlens.operators.sequences import with_window_columns, ordinal
from depotlens.plans.archive import Archive, Data
from depotlens.runtime.parallel import run_concurrently_ordered
from depotlens.runtime.scratch import materialize
from depotlens.sinks.snapshot import write_table

log = logging.getLogger(__name__)


def dependency_edges(spark: SparkSession, data: Data) -> DataFrame:
    """Return the edge list, with each edge's phases and whether the reverse edge also exists."""
    archive = Archive.open(spark, data)
    undirected_window = Window.partitionBy(
        F.least("src", "dst"), F.greatest("src", "dst")
    )
    edges = archive.edges.withColumn(
        "mutual", F.count("*").over(undirected_window) == 2
    )
    return archive.with_names(edges, src="src", dst="dst")


def reverse_edges(spark: SparkSession, data: Data) -> DataFrame:
    """Return the transposed edge list, from each distribution to its direct dependents."""
    archive = Archive.open(spark, data)
    transposed = propagation.reverse_edges(archive.edges.select("src", "dst"))
    return archive.with_names(transposed, src="src", dst="dst")


def reverse_dependencies(spark: SparkSession, data: Data) -> DataFrame:
    """Return a sorted array of direct dependents for each distribution.

    Each array must fit in a single row. If a distribution has more than a few million dependents,
    use ``reverse_dependency_pages``.
    """
    archive = Archive.open(spark, data)
    endpoints_expr = "stack(2, dst, distribution, src, NULL) AS (id, dependent)"
    neighbours = (
        archive.links.select("src", "dst", "distribution")
        .distinct()
        .selectExpr(endpoints_expr)
        .groupBy("id")
        .agg(
            F.expr("sort_array(collect_list(dependent)) AS names"),
            F.expr("count(*) AS degree"),
        )
    )
    return archive.vertices.join(neighbours, "id", "left").selectExpr(
        "distribution",
        "coalesce(names, array()) AS dependents",
        "bigint(coalesce(array_size(names), 0)) AS dependent_count",
        "coalesce(degree - array_size(names), 0) AS dependency_count",
    )


def reverse_dependency_pages(
    spark: SparkSession, data: Data, page_size: int = 100
) -> DataFrame:
    """Paginate each distribution's direct dependents in name order, up to ``page_size`` per page."""
    edges = (
        Archive.open(spark, data).links.select("dependency", "distribution").distinct()
    )
    return (
        with_window_columns(edges, ["dependency"], ["distribution"], place=ordinal())
        .groupBy("dependency", F.expr(f"(place - 1) DIV {page_size} + 1"))
        .agg(F.expr("sort_array(collect_list(distribution))"))
        .toDF("distribution", "page", "dependents")
    )


def transitive_closure(spark: SparkSession, data: Data) -> DataFrame:
    """Return the transitive closure, including self-pairs, with each pair's shortest distance."""
    archive = Archive.open(spark, data)
    pairs = closure.transitive_closure(archive.vertices, archive.edges)
    for endpoint in ("root", "node"):
        names = archive.vertices.selectExpr(
            f"id AS {endpoint}", f"distribution AS {endpoint}_name"
        )
        pairs = closure.join_vertex_attributes(pairs, names, endpoint)
    return pairs.selectExpr("root_name AS root", "node_name AS node", "distance")


def deepest_chains(spark: SparkSession, data: Data) -> DataFrame:
    """Return each distribution's most distant dependency and the path to it."""
    archive = Archive.open(spark, data)
    return paths.deepest_chains(archive.vertices, archive.stored_edges)


def dependency_cost(spark: SparkSession, data: Data) -> DataFrame:
    """Compute how much removing each direct dependency would reduce a distribution's weight."""
    archive = Archive.open(spark, data)
    costs = paths.edge_costs(archive.vertices, archive.stored_edges)
    return archive.with_names(costs, src="distribution", dst="dependency")


def dependency_cycles(spark: SparkSession, data: Data) -> DataFrame:
    """Return distributions with circular dependencies, flagging those in a runtime cycle."""
    archive = Archive.open(spark, data)
    edges = archive.stored_edges
    scc_members = materialize(
        cycles.strongly_connected_components(cycles.trim_acyclic_edges(edges))
    )

    def assign_cycle_names() -> DataFrame:
        cycle_vertices = archive.vertices.join(scc_members, "id", "left_semi")
        return components.assign_group_names(
            cycle_vertices, scc_members.toDF("id", "label"), "cycle"
        )

    def find_runtime_cycles() -> DataFrame:
        # Every runtime cycle lies within one of the strongly connected components found above.
        internal_edges = edges.filter("runtime").join(
            scc_members.toDF("src", "unit"), "src"
        )
        internal_edges = internal_edges.join(
            scc_members.toDF("dst", "unit"), ["dst", "unit"], "left_semi"
        )
        return cycles.strongly_connected_components(internal_edges)

    named_cycles, runtime_cycles = run_concurrently_ordered(
        spark, assign_cycle_names, find_runtime_cycles
    )
    return named_cycles.join(runtime_cycles, "id", "left").selectExpr(
        "distribution", "cycle", "size", "unit IS NOT NULL AS at_runtime"
    )


def build_order(spark: SparkSession, data: Data) -> DataFrame:
    """Assign build waves in topological order: dependencies first, with each cycle as one unit."""
    archive = Archive.open(spark, data)
    edges = archive.stored_edges.select("src", "dst")
    scc_members = materialize(
        cycles.strongly_connected_components(cycles.trim_acyclic_edges(edges))
    )
    units, waves = run_concurrently_ordered(
        spark,
        lambda: components.assign_group_names(
            archive.vertices, scc_members.toDF("id", "label"), "name"
        ),
        lambda: paths.longest_path_lengths(cycles.contract_edges(edges, scc_members)),
    )
    return (
        units.join(scc_members, "id", "left")
        .withColumn("id", F.coalesce("unit", "id"))
        .join(waves, "id", "left")
        .selectExpr("distribution", "name AS unit", "coalesce(length, 0) AS wave")
    )


def ecosystem_components(spark: SparkSession, data: Data) -> DataFrame:
    """Group distributions into the weakly connected components of the dependency graph."""
    archive = Archive.open(spark, data)
    labels = components.connected_components(archive.edges)
    return components.assign_group_names(archive.vertices, labels, "component").drop(
        "id"
    )


def dependency_communities(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Detect communities in the dependency graph, and log and store their modularity."""
    archive = Archive.open(spark, data)
    labels, modularity = components.communities(archive.edges)
    log.info("the communities reach a modularity of %.4f", modularity)
    write_table(
        spark.sql("SELECT :q AS modularity", {"q": modularity}), "quality", output
    )
    return components.assign_group_names(archive.vertices, labels, "community").drop(
        "id"
    )
