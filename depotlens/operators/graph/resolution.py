"""Dependency resolution: select one release per dependency, for all distributions at once.

First, releases with a requirement that no remaining release satisfies are pruned until a fixed
point is reached (arc consistency). A distribution with no releases left cannot be installed.

Each requirement then picks the latest remaining release in its range, which yields a release
graph. If an install reaches several releases of one distribution, it takes the oldest, the only
one within all upper bounds, and drops dependencies required only by the newer ones.

This resolves nearly all installs using only joins. Each install that still violates a range runs a
backtracking search in its own task, which finds a solution or proves that none exists. The search
sees only distributions that an upper bound can affect; all others can safely use their latest
release and are joined in afterwards.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from depotlens.functions.versions import just_above, release_order, version_intervals
from depotlens.operators.graph import backtracking
from depotlens.operators.graph.closure import transitive_closure
from depotlens.operators.graph.propagation import propagate
from depotlens.operators.sequences import as_of_join
from depotlens.operators.skew import max_group_size, splittable
from depotlens.runtime.scratch import materialize, store

# Pickle the search module by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(backtracking)


def candidate_releases(uploads: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return the latest upload of each stable, comparable version of the given vertices.

    ``serial`` is unique and increases with the version within a distribution.
    """
    stable_uploads = uploads.where("NOT contains(version, '_')").withColumn(
        "rank", release_order("version")
    )
    return materialize(
        stable_uploads.join(vertices.select("id", "distribution"), "distribution")
        .groupBy("id", "rank")
        .agg(F.expr("max(struct(released, release, version)) AS last"))
        .where("rank IS NOT NULL")
        .orderBy("id", "rank")
        .select(F.monotonically_increasing_id().alias("serial"), "id", "rank", "last.*")
    )


def _prune_unusable_releases(
    releases: DataFrame, dependencies: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the usable releases and all requirements as (serial, dst, declared, intervals, pick).

    ``pick`` is the latest usable release in the range, or null. It is looked up once per
    distinct range, regardless of how many releases declare that range.
    """
    declared_requirements = dependencies.selectExpr(
        "serial", "dst", "nvl(version, '') AS declared"
    )
    declared_requirements = materialize(declared_requirements.distinct())
    ranges = declared_requirements.select("declared").distinct()
    ranges = ranges.withColumn("intervals", version_intervals("declared"))
    ranges = ranges.select("*", F.inline_outer("intervals"))
    constraints = declared_requirements.select("dst", "declared").distinct()
    constraints = materialize(
        constraints.join(splittable(ranges, "declared"), "declared")
    )
    max_group_rows = max_group_size(constraints, "dst") + max_group_size(releases, "id")

    usable, unmet_count = releases, 0
    while True:
        candidates = usable.select(
            F.col("id").alias("dst"), just_above("rank").alias("fits"), "serial"
        )
        matched = (
            as_of_join(
                constraints,
                candidates,
                "dst",
                "high",
                "fits",
                largest_group=max_group_rows,
            )
            .groupBy("dst", "declared", "intervals")
            .agg(F.expr("max(IF(match.fits > low, match.serial, NULL)) AS pick"))
        )
        picks = store(matched, unmet="count_if(pick IS NULL)")
        requirements = declared_requirements.join(picks.rows, ["dst", "declared"])
        if picks["unmet"] == unmet_count:
            return usable, requirements
        unusable = requirements.where("pick IS NULL").select("serial").distinct()
        usable = releases.join(unusable, "serial", "left_anti")
        unmet_count = picks["unmet"]


def _get_latest_releases(releases: DataFrame) -> DataFrame:
    return releases.groupBy("id").agg(F.expr("max(serial) AS serial"))


def _get_transitive_picks(
    releases: DataFrame, latest: DataFrame, requirements: DataFrame
) -> DataFrame:
    """Return the transitive closure of picks as (root, node), with the node's distribution id."""
    edges = requirements.selectExpr("serial AS src", "pick AS dst").distinct()
    closure = transitive_closure(latest.selectExpr("serial AS id"), edges)
    return closure.join(releases.selectExpr("serial AS node", "id"), "node")


def _get_install_members(
    closure: DataFrame, latest: DataFrame, requirements: DataFrame
) -> DataFrame:
    """Return (install, id, serial, contested): the oldest reachable release of each required id."""
    reachable = closure.join(latest.toDF("install", "root"), "root").select(
        "install", "id", "node"
    )
    selected = materialize(
        reachable.groupBy("install", "id")
        .agg(F.expr("min(node) AS serial"), F.expr("count(*) > 1 AS contested"))
        .withColumn("slot", F.monotonically_increasing_id())
    )

    # Only transitive dependencies of a rejected release can have become orphaned.
    rejected = reachable.join(selected.where("contested"), ["install", "id"]).where(
        "node > serial"
    )
    rejected_deps = rejected.selectExpr("install", "node AS root").join(closure, "root")
    orphan_candidates = selected.where("id <> install").join(
        rejected_deps, ["install", "id"], "left_semi"
    )
    orphan_candidates = materialize(
        orphan_candidates.selectExpr("install", "id AS dst", "slot AS doubtful")
    )
    incoming_edges = materialize(
        selected.join(requirements, "serial")
        .join(orphan_candidates, ["install", "dst"])
        .selectExpr("slot AS src", "doubtful AS dst")
    )
    seed_edges = incoming_edges.join(
        orphan_candidates.selectExpr("doubtful AS src"), "src", "left_anti"
    )
    seeds = seed_edges.selectExpr("dst AS id", "true AS value").distinct()
    still_required = propagate(seeds, incoming_edges, "max(value)").selectExpr(
        "id AS slot"
    )
    orphans = orphan_candidates.selectExpr("doubtful AS slot").join(
        still_required, "slot", "left_anti"
    )
    return selected.join(materialize(orphans), "slot", "left_anti")


def _find_conflicts(
    releases: DataFrame, members: DataFrame, requirements: DataFrame
) -> DataFrame:
    """Return member requirements violated because another requirement picked an older release."""
    downgraded = members.where("contested").join(
        releases.select("serial", "rank"), "serial"
    )
    return (
        members.join(requirements, "serial")
        .join(
            materialize(downgraded.selectExpr("install", "id AS dst", "rank")),
            ["install", "dst"],
        )
        .where("NOT exists(intervals, i -> i.low <= rank AND rank < i.high)")
    )


def _find_constrained_ids(
    latest: DataFrame, requirements: DataFrame, closure: DataFrame
) -> DataFrame:
    """Return ids whose latest release is excluded by a range or transitively requires such an id.

    The latest release of any other distribution satisfies every range and has only unconstrained
    dependencies. It is therefore compatible with every solution, and the search can skip it.
    """
    picks_with_latest = (
        requirements.selectExpr("dst AS id", "pick").distinct().join(latest, "id")
    )
    capped_ids = picks_with_latest.where("pick <> serial").select("id").distinct()
    roots = (
        closure.join(capped_ids, "id", "left_semi")
        .selectExpr("root AS serial")
        .distinct()
    )
    return materialize(latest.join(roots, "serial").select("id"))


def _search_solutions(
    installs: DataFrame,
    usable: DataFrame,
    latest: DataFrame,
    requirements: DataFrame,
    closure: DataFrame,
) -> DataFrame:
    """Return (install, id, serial) rows that satisfy every range, for each solvable install."""
    constrained_ids = _find_constrained_ids(latest, requirements, closure)
    constraints = requirements.join(constrained_ids.toDF("dst"), "dst", "left_semi")
    requirements_expr = "sort_array(collect_list(IF(dst IS NULL, NULL, struct(dst, intervals)))) AS needs"
    candidates = usable.join(constrained_ids, "id").join(constraints, "serial", "left")
    candidates = materialize(
        candidates.groupBy("id", "serial", "rank").agg(F.expr(requirements_expr))
    )
    candidate_edges = candidates.selectExpr("id AS src", "explode(needs.dst) AS dst")
    seeds = installs.selectExpr("install AS id", "install", "true AS value")
    search_input = (
        propagate(seeds, candidate_edges, "max(value)")
        .drop("value")
        .join(candidates, "id")
    )
    output_schema = from_arrow_schema(backtracking.OUTCOME_SCHEMA)
    solutions = search_input.groupBy("install").applyInArrow(
        backtracking.search_install, output_schema
    )
    solutions = materialize(solutions)

    unconstrained = solutions.join(requirements, "serial").join(
        constrained_ids.toDF("dst"), "dst", "left_anti"
    )
    transitive_deps = (
        unconstrained.selectExpr("install", "pick AS root")
        .distinct()
        .join(closure, "root")
    )
    return materialize(
        solutions.union(transitive_deps.select("install", "id", "node").distinct())
    )


def resolve_installs(
    releases: DataFrame, dependencies: DataFrame, unusable: DataFrame
) -> DataFrame:
    """Return one row per ``install`` and member ``id``, with the selected release's ``serial``.

    ``dependencies`` has the ``serial`` of a release, a distribution ``dst`` that it requires and
    the declared ``version`` range. Releases whose ``serial`` is in ``unusable`` are never selected.

    ``resolved`` is the same on all rows of an install: true if they satisfy every range, and false
    if no solution exists. In that case the rows show the initial selection, and ``unmet`` and
    ``unmet_range`` identify a member's unsatisfied requirement. A distribution without a usable
    release gets a single row, for its latest release.
    """
    usable, all_requirements = _prune_unusable_releases(
        materialize(releases.join(unusable, "serial", "anti")), dependencies
    )
    latest = materialize(_get_latest_releases(usable))
    relevant_serials = (
        latest.select("serial").union(all_requirements.select("pick")).distinct()
    )
    requirements = materialize(
        all_requirements.join(
            splittable(relevant_serials, "serial"), "serial", "left_semi"
        )
    )
    closure = _get_transitive_picks(releases, latest, requirements)
    members = _get_install_members(closure, latest, requirements)

    uninstallable = (
        _get_latest_releases(releases)
        .join(latest, "id", "left_anti")
        .withColumn("install", F.col("id"))
    )
    unmet_requirements = uninstallable.join(
        all_requirements.where("pick IS NULL"), "serial"
    )
    failures = materialize(
        _find_conflicts(releases, members, requirements)
        .unionByName(unmet_requirements, allowMissingColumns=True)
        .groupBy("install", "id")
        .agg(F.expr("min(struct(dst AS unmet, declared AS unmet_range)) AS first"))
        .select("install", "id", "first.*")
    )
    conflicting_installs = failures.join(
        latest.selectExpr("id AS install"), "install"
    ).select("install")
    conflicting_installs = store(conflicting_installs.distinct(), count="count(*)")
    initial_selection = (
        members.selectExpr("install", "id", "serial", "true AS resolved")
        .unionByName(uninstallable.withColumn("resolved", F.lit(False)))
        .join(failures, ["install", "id"], "left")
    )
    if not conflicting_installs["count"]:
        return initial_selection

    solutions = _search_solutions(
        conflicting_installs.rows, usable, latest, all_requirements, closure
    )
    return (
        initial_selection.join(
            solutions.select("install").distinct(), "install", "left_anti"
        )
        .join(
            conflicting_installs.rows.withColumn("clashes", F.lit(True)),
            "install",
            "left",
        )
        .withColumn("resolved", F.expr("resolved AND clashes IS NULL"))
        .drop("clashes")
        .unionByName(
            solutions.withColumn("resolved", F.lit(True)), allowMissingColumns=True
        )
    )
