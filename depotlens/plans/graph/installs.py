"""Dependency resolution for installs, based on the upload history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotlens.functions.versions import is_valid_range
from depotlens.operators.graph.metrics import link_requirements
from depotlens.operators.graph.resolution import candidate_releases, resolve_installs
from depotlens.operators.staging import stage_requires
from depotlens.plans.archive import Archive, Data
from depotlens.runtime.scratch import materialize


def resolve_install_versions(spark: SparkSession, data: Data) -> DataFrame:
    """Resolve each distribution's dependencies to compatible releases, or report the conflict.

    Returns one row per ``distribution`` and ``member`` of its install. ``resolved`` is true if the
    selected releases satisfy every version range and false if no set of stable releases does; no
    install is left undecided. ``conflict_with`` and ``conflict_range`` identify an unsatisfied
    requirement of the member, and ``missing_module`` one that neither an indexed distribution nor
    the language provides. ``unreadable_range`` is a range declared by the member that was ignored
    because it cannot be parsed. A distribution with no installable release gets a single unresolved
    row for its latest stable release, with a null ``release`` if it has none.

    A module is assumed to have the version of its release and the provider listed in the index.
    """
    archive = Archive.open(spark, data)
    vertices = archive.vertices
    releases = candidate_releases(archive.dated_uploads, vertices)
    requirements = stage_requires(releases, archive["src_meta_dependency"])
    requirements = materialize(requirements.select("serial", "id", "module", "version"))
    links = link_requirements(requirements, archive["src_mods"], vertices)
    indexed_modules = archive["src_mods"].join(
        vertices.selectExpr("id AS dist_id"), "dist_id"
    )
    available = (
        archive["core_modules"]
        .select("module")
        .union(indexed_modules.select("mod_name"))
    )
    missing = requirements.filter("module IS NOT NULL").join(
        available, "module", "left_anti"
    )
    missing = materialize(
        missing.groupBy("serial").agg(F.expr("min(module) AS missing_module"))
    )
    ranges = materialize(requirements.select("version").distinct())
    invalid_ranges = links.join(
        materialize(ranges.filter(~is_valid_range("version"))), "version"
    )
    invalid_ranges = invalid_ranges.groupBy("serial").agg(
        F.expr("min(version) AS unreadable_range")
    )
    release_details = (
        releases.drop("id")
        .join(missing, "serial", "left")
        .join(invalid_ranges, "serial", "left")
    )
    install_plans = (
        resolve_installs(releases, links, missing)
        .join(materialize(release_details), "serial")
        .join(
            vertices.selectExpr("id AS unmet", "distribution AS conflict_with"),
            "unmet",
            "left",
        )
        .transform(archive.with_names, install="distribution", id="member")
        .selectExpr(
            "distribution",
            "member",
            "release",
            "version",
            "resolved",
            "conflict_with",
            "unmet_range AS conflict_range",
            "missing_module",
            "unreadable_range",
        )
    )
    unreleased = vertices.join(releases, "id", "left_anti").selectExpr(
        "distribution", "distribution AS member", "false AS resolved"
    )
    return install_plans.unionByName(unreleased, allowMissingColumns=True)
