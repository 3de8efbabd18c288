"""Modules provided by each release: version history, providers and version range matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotlens.functions.versions import (
    is_valid_range,
    version_intervals,
    version_sort_key,
)
from depotlens.operators.intervals import aggregate_intervals
from depotlens.operators.sequences import with_window_columns, max_before, ordinal
from depotlens.operators.sieve import BloomFilter
from depotlens.operators.skew import max_group_size, splittable
from depotlens.plans.archive import Archive, Data
from depotlens.runtime.scratch import materialize, store


def _get_dated_releases(archive: Archive) -> DataFrame:
    return archive.dated_uploads.filter("distribution IS NOT NULL").drop("version")


def _get_module_versions(archive: Archive, provides: DataFrame) -> DataFrame:
    """Return dated releases' distinct module versions. Sort key ``order`` is null if unparseable."""
    provided = provides.filter("module IS NOT NULL")
    versions = (
        provided.join(_get_dated_releases(archive), "release").drop("author").distinct()
    )
    return materialize(versions.withColumn("order", version_sort_key("version")))


def module_version_history(spark: SparkSession, data: Data) -> DataFrame:
    """Return each module's version history, with version ranks and downgrade flags.

    ``version_rank`` is the 1-based dense rank of parseable versions by ``version_sort_key``.
    ``downgrade`` flags a version lower than one that the same distribution released earlier.
    """
    archive = Archive.open(spark, data)
    versions = _get_module_versions(archive, archive["src_provides"])
    valid_versions = versions.filter("order IS NOT NULL")
    max_group_rows = max_group_size(versions, "module")
    distinct_versions = valid_versions.select("module", "order").distinct()
    ranks = with_window_columns(
        distinct_versions,
        ["module"],
        ["order"],
        largest_group=max_group_rows,
        version_rank=ordinal(),
    )
    partition_cols = ["module", "distribution"]
    order_cols = ["released", "release"]
    release_max = valid_versions.groupBy(*partition_cols, *order_cols).agg(
        F.max("order").alias("top")
    )
    previous_max = with_window_columns(
        release_max,
        partition_cols,
        order_cols,
        largest_group=max_group_rows,
        peak=max_before("top"),
    )
    return (
        versions.join(previous_max, [*partition_cols, *order_cols], "left")
        .join(splittable(ranks, "module"), ["module", "order"], "left")
        .withColumn("downgrade", F.expr("coalesce(peak > order, false)"))
        .select(
            "module", "release", "version", "distribution", "version_rank", "downgrade"
        )
    )


def match_version_ranges(spark: SparkSession, data: Data) -> DataFrame:
    """Count the releases that provide each module and those that satisfy each declared range.

    An unparseable range (``readable`` is false) matches every version, and a missing or
    unparseable version satisfies every range. ``newest`` is the latest matching upload.
    """
    archive = Archive.open(spark, data)
    declared = (
        archive["src_meta_dependency"]
        .filter("module IS NOT NULL")
        .groupBy("module", F.col("version").alias("version_range"))
        .agg(F.expr("count(DISTINCT release) AS required_by"))
        .withColumn("intervals", version_intervals("version_range"))
    )
    agg_exprs = [F.expr("sum(admitted) AS admitted"), F.expr("max(newest) AS newest")]

    def aggregate_by_version_set(provides: DataFrame) -> DataFrame:
        per_release = _get_module_versions(archive, provides).groupBy(
            "module", "released", "release"
        )
        per_release = per_release.agg(
            F.expr("IF(every(order IS NOT NULL), collect_set(order), NULL) AS orders")
        )
        per_release = per_release.selectExpr(
            "*", "1L AS admitted", "struct(released, release) AS newest"
        )
        grouped = per_release.groupBy("module", F.sort_array("orders").alias("orders"))
        return materialize(grouped.agg(*agg_exprs))

    declared = store(declared, modules="approx_count_distinct(module)")
    module_filter = BloomFilter(declared.rows.select("module"), declared["modules"])
    ranges = declared.rows
    version_sets = aggregate_by_version_set(
        module_filter.sift(archive["src_provides"], "module")
    )
    # Nearly every release has one parseable version per module and is counted by its sort key.
    single_versions = version_sets.filter("size(orders) = 1").selectExpr(
        "*", "orders[0] AS at"
    )
    intervals = ranges.select("module", "version_range", F.inline("intervals"))
    single_matches = aggregate_intervals(
        intervals, single_versions, "module", agg_exprs
    )
    in_range_expr = (
        "exists(orders, o -> exists(intervals, i -> i.low <= o AND o < i.high))"
    )
    other_matches = ranges.join(
        version_sets.filter("orders IS NULL OR size(orders) > 1"), "module"
    )
    other_matches = other_matches.filter(f"orders IS NULL OR {in_range_expr}").select(
        single_matches.columns
    )
    release_counts = version_sets.groupBy("module").agg(
        F.expr("sum(admitted) AS offered")
    )
    return (
        ranges.drop("intervals")
        .unionByName(single_matches.union(other_matches), allowMissingColumns=True)
        .groupBy("module", "version_range")
        .agg(F.max("required_by").alias("required_by"), *agg_exprs)
        .join(splittable(release_counts, "module"), "module", "left")
        .select(
            "module",
            "version_range",
            is_valid_range("version_range").alias("readable"),
            *("required_by", "offered", "admitted"),
            F.col("newest.release").alias("newest"),
        )
        .fillna(0)
    )


def contested_modules(spark: SparkSession, data: Data) -> DataFrame:
    """Find modules provided by multiple distributions: bundled copies, splits or takeovers.

    Returns one row per module and provider. ``original`` flags the first provider. ``outsider``
    flags a provider whose first release of the module came from an author who had not yet released
    the original distribution. ``still_ships`` and ``in_index`` describe the current state.
    """
    archive = Archive.open(spark, data)
    releases = materialize(_get_dated_releases(archive))
    provided = archive["src_provides"].select("module", "release").dropna().distinct()
    providers = materialize(
        provided.join(releases, "release")
        .groupBy("module", "distribution")
        .agg(
            F.expr("count(*) AS releases"),
            F.expr("min(struct(released, release, author, distribution)) AS first"),
            F.expr("max(struct(released, release)) AS last"),
        )
    )
    origins = providers.groupBy("module").agg(
        F.expr("count(*) AS rivals"), F.expr("min(first) AS origin")
    )
    author_first_uploads = releases.groupBy(F.expr("distribution AS home"), "author")
    author_first_uploads = splittable(
        author_first_uploads.agg(F.expr("min(released) AS since")), "home"
    )
    latest_releases = releases.groupBy("distribution").agg(
        F.expr("max(struct(released, release)) AS now")
    )
    indexed = archive.modules.selectExpr(
        "module", "distribution", "true AS in_index"
    ).distinct()
    return (
        providers.join(splittable(origins.filter("rivals > 1"), "module"), "module")
        .join(
            author_first_uploads,
            F.expr("origin.distribution = home AND first.author = author"),
            "left",
        )
        .join(splittable(latest_releases, "distribution"), "distribution")
        .join(indexed, ["module", "distribution"], "left")
        .selectExpr(
            "module",
            "distribution",
            "releases",
            "first.release AS first_release",
            "first = origin AS original",
            "coalesce(since > first.released, true) AS outsider",
            "last = now AS still_ships",
            "in_index IS NOT NULL AS in_index",
        )
    )
