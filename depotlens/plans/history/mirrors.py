"""Prune a mirror to the releases that the index still requires."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotlens.functions.versions import version_intervals, version_sort_key
from depotlens.operators.graph.propagation import propagate
from depotlens.operators.intervals import aggregate_intervals
from depotlens.operators.sieve import BloomFilter
from depotlens.operators.skew import splittable
from depotlens.plans.archive import Archive, Data
from depotlens.runtime.parallel import run_concurrently_ordered
from depotlens.runtime.scratch import materialize, scratch_scope, store
from depotlens.sinks.snapshot import write_table

_REQUIREMENT_KEYS = ["module", "version_range"]


def _known_releases(archive: Archive) -> DataFrame:
    """Return (release, indexed, released) for releases that are indexed or have an upload time."""
    dated_uploads = archive.dated_uploads.filter("distribution IS NOT NULL")
    return (
        dated_uploads.selectExpr("release", "false AS indexed", "released")
        .union(archive.indexed.selectExpr("release", "true", "bigint(NULL)"))
        .groupBy("release")
        .agg(F.expr("bool_or(indexed) AS indexed"), F.expr("max(released) AS released"))
    )


def uncovered_requirements(
    releases: DataFrame, requirements: DataFrame, provides: DataFrame
) -> DataFrame:
    """Return (release, module, pulls_in) for requirements of ``releases`` not met by the index.

    ``pulls_in`` is the latest upload that provides a matching version of the module, or null.
    Each distinct (module, range) pair is matched once against pre-aggregated blocks of versions,
    which avoids a Cartesian product for modules with many ranges and many releases.
    """
    agg_exprs = [F.expr("bool_or(indexed) AS indexed"), F.expr("max(newest) AS newest")]
    declared = requirements.filter("module IS NOT NULL")
    declared = declared.selectExpr(
        "release", "module", "nvl(version, '') AS version_range"
    )
    ranges = declared.select(_REQUIREMENT_KEYS).distinct()
    ranges = ranges.withColumn("intervals", version_intervals("version_range"))
    stored_ranges = store(ranges, modules="approx_count_distinct(module)")
    ranges = stored_ranges.rows
    module_filter = BloomFilter(
        stored_ranges.rows.select("module"), stored_ranges["modules"]
    )
    provided_versions = materialize(
        module_filter.sift(provides.filter("module IS NOT NULL"), "module")
        .join(releases, "release")
        .withColumn(
            "newest", F.expr("IF(released IS NULL, NULL, struct(released, release))")
        )
        .groupBy("module", "version")
        .agg(*agg_exprs)
        .withColumn("at", version_sort_key("version"))
    )
    intervals = ranges.select(*_REQUIREMENT_KEYS, F.inline("intervals"))
    range_matches = aggregate_intervals(
        intervals, provided_versions.filter("at IS NOT NULL"), "module", agg_exprs
    )
    # A missing or unparseable version satisfies every range.
    wildcard_matches = splittable(
        provided_versions.filter("at IS NULL").groupBy("module").agg(*agg_exprs),
        "module",
    )
    matches = range_matches.union(
        ranges.join(wildcard_matches, "module").select(range_matches.columns)
    )
    resolutions = ranges.select(_REQUIREMENT_KEYS).join(
        matches.groupBy(_REQUIREMENT_KEYS).agg(*agg_exprs), _REQUIREMENT_KEYS, "left"
    )
    resolutions = resolutions.filter("indexed IS NOT TRUE").selectExpr(
        *_REQUIREMENT_KEYS, "newest.release AS pulls_in"
    )
    uncovered = store(resolutions, asks="count(*)")
    candidates = BloomFilter(
        uncovered.rows.select(_REQUIREMENT_KEYS), uncovered["asks"]
    ).sift(declared, *_REQUIREMENT_KEYS)
    uncovered_by_release = candidates.join(uncovered.rows, _REQUIREMENT_KEYS).join(
        releases, "release", "left_semi"
    )
    return uncovered_by_release.distinct().select("release", "module", "pulls_in")


def plan_minimal_mirror(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Flag the releases that a pruned mirror must ``keep`` and write them to ``<output>/keep``.

    Returns one row per release that is indexed or has an upload time. Indexed releases are always
    retained. If none satisfies a requirement (of any phase), the latest upload that does is also
    retained, recursively. ``distance`` is the minimum number of such hops, or null for a release
    that can be removed. ``needed_by`` counts the other retained releases that directly require it.
    ``unmet`` counts the modules it requires that cannot be resolved, excluding core modules.
    """
    archive = Archive.open(spark, data)
    with scratch_scope() as scope:
        releases = materialize(_known_releases(archive))
        requirements = archive["src_meta_dependency"]
        provides = archive["src_provides"]
        uncovered = materialize(
            uncovered_requirements(releases, requirements, provides)
        )
        edges = (
            uncovered.filter("pulls_in <> release")
            .selectExpr("release", "pulls_in")
            .distinct()
        )
        edges = materialize(edges.toDF("src", "dst"))
        seeds = releases.filter("indexed").selectExpr("release AS id", "0L AS value")
        retained = propagate(seeds, edges, "min(value)", "value + 1").toDF(
            "release", "distance"
        )

        dependent_counts = (
            edges.join(retained.selectExpr("release AS src"), "src")
            .groupBy("dst")
            .count()
        )
        unresolved = (
            uncovered.filter("pulls_in IS NULL").select("release", "module").distinct()
        )
        unresolved = unresolved.join(archive["core_modules"], "module", "left_anti")
        plan = (
            releases.join(retained, "release", "left")
            .join(dependent_counts.toDF("release", "needed_by"), "release", "left")
            .join(unresolved.groupBy("release").count(), "release", "left")
            .selectExpr(
                "release",
                "distance IS NOT NULL AS keep",
                "distance",
                "nvl(needed_by, 0) AS needed_by",
                "nvl(count, 0) AS unmet",
            )
        )
        plan, _ = run_concurrently_ordered(
            spark,
            lambda: materialize(plan),
            lambda: write_table(retained, "keep", output, ["release"]),
        )
        return scope.keep(plan)
