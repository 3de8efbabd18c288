"""Build an archive's dependency graph and compute the two metrics stored in the warehouse.

*Weight* is the number of distributions needed to install a distribution, including itself. Bundles
and joke distributions have no weight and are neither counted nor traversed. *Volatility* is the
number of direct and transitive dependents, with no names excluded.

Pass an approximate link ``count`` to aggregate links into edges in tasks of bounded size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from depotlens.functions.text import has_prefix
from depotlens.operators.graph.reach import Reachability
from depotlens.operators.keyed import left_join_by_key
from depotlens.operators.staging import UNWEIGHTED_PREFIXES, exclude_name_prefixes
from depotlens.runtime.parallel import in_bounded_tasks, run_concurrently_ordered
from depotlens.runtime.scratch import store

PHASES = ("runtime", "build", "configure")


def link_requirements(
    requirements: DataFrame, mods: DataFrame, vertices: DataFrame
) -> DataFrame:
    """Join staged requirements to their providers in ``vertices``, dropping self-dependencies.

    The dependent's ``id`` becomes ``src``; the provider is added as ``dst`` and ``dependency``.
    Providers are resolved first, so the many rows of a hub module go through only one join, whose
    skewed partitions adaptive query execution can split. A shuffle hash join is used because a
    sort-merge join would hold all of a hub's requirements in one task.
    """
    providers = mods.selectExpr("mod_name AS module", "dist_id AS dst").join(
        vertices.selectExpr("id AS dst", "distribution AS dependency"), "dst"
    )
    required = requirements.withColumnRenamed("id", "src")
    return required.join(providers.hint("shuffle_hash"), "module").filter("src <> dst")


def _group_by_edge(links: DataFrame, count: float) -> GroupedData:
    """Group links by edge outside the upstream join stage, where one task holds a hub's links."""
    return in_bounded_tasks(links, count, "src", "dst").groupBy("src", "dst")


def dependency_edges(links: DataFrame, count: float = 0) -> DataFrame:
    """Deduplicate links into (src, dst) edges, flagging each phase in which the edge occurs."""
    phase_flags = (
        F.expr(f"bool_or(phase <=> '{phase}') AS {phase}") for phase in PHASES
    )
    return _group_by_edge(links, count).agg(*phase_flags)


def filter_links_for_weight(
    links: DataFrame, prefixes: Sequence[str] = UNWEIGHTED_PREFIXES
) -> DataFrame:
    """Keep the links that count towards weight: those with no excluded prefix at either end."""
    for name_col in ("distribution", "dependency"):
        links = exclude_name_prefixes(links, name_col, prefixes)
    return links


def weight(
    vertices: DataFrame,
    links: DataFrame,
    prefixes: Sequence[str] = UNWEIGHTED_PREFIXES,
    count: float = 0,
) -> DataFrame:
    """Return the vertices not excluded by ``prefixes``, with a ``weight`` column."""
    edges = dependency_edges(filter_links_for_weight(links, prefixes), count)
    return (
        exclude_name_prefixes(vertices, prefixes=prefixes)
        .join(Reachability.of(edges).descendants(), "id", "left")
        .selectExpr(*vertices.columns, "coalesce(counts[0], 0) + 1 AS weight")
    )


def volatility(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Return all vertices with a ``volatility`` column."""
    return vertices.join(Reachability.of(edges).ancestors(), "id", "left").selectExpr(
        *vertices.columns, "coalesce(counts[0], 0) AS volatility"
    )


def compute_metrics_by_state(
    vertices: DataFrame,
    links: DataFrame,
    num_states: int,
    prefixes: Sequence[str] = UNWEIGHTED_PREFIXES,
    count: float = 0,
) -> DataFrame:
    """Add weight and volatility for several archive states using a single transitive closure.

    ``vertices`` has one row per ``id`` and zero-based ``state``. Each link's ``states`` bitmask
    marks the states in which it exists. Vertices excluded from weight get a weight of 0.
    """
    is_unweighted = has_prefix("distribution", prefixes)
    # The low bits represent the full graphs, the high bits the filtered graphs used for weight.
    combined_mask = F.expr(f"bigint(states) | shiftleft(bigint(states), {num_states})")
    graph_mask = F.when(
        is_unweighted | has_prefix("dependency", prefixes), F.col("states")
    )
    masked_links = links.select(
        "src", "dst", graph_mask.otherwise(combined_mask).alias("graphs")
    )
    edges = _group_by_edge(masked_links, count).agg(F.expr("bit_or(graphs) AS graphs"))
    reach = Reachability(edges, 2 * num_states)
    descendants = reach.descendants().toDF("id", "below")
    ancestors = reach.ancestors().toDF("id", "above")
    # Materialize the counts so that their aggregations do not share a task with the joins.
    descendant_counts, ancestor_counts = run_concurrently_ordered(
        vertices.sparkSession,
        lambda: store(descendants, count="count(*)"),
        lambda: store(ancestors, count="count(*)"),
    )
    with_counts = left_join_by_key(
        vertices,
        "id",
        descendant_counts["count"] + ancestor_counts["count"],
        descendant_counts.rows,
        ancestor_counts.rows,
    )
    weight_expr = F.expr(f"coalesce(below[state + {num_states}], 0) + 1")
    return with_counts.select(
        *vertices.columns,
        F.when(is_unweighted, 0).otherwise(weight_expr).alias("weight"),
        F.expr("coalesce(above[state], 0) AS volatility"),
    )


def graph_metrics(
    vertices: DataFrame,
    links: DataFrame,
    prefixes: Sequence[str] = UNWEIGHTED_PREFIXES,
    count: float = 0,
) -> DataFrame:
    """Return all vertices with ``weight`` and ``volatility`` columns."""
    vertices = vertices.selectExpr("*", "0 AS state")
    links = links.selectExpr("*", "1L AS states")
    return compute_metrics_by_state(vertices, links, 1, prefixes, count).drop("state")
