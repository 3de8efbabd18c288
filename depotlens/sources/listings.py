"""Parse a mirror's author and package listings into the three package index tables."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotlens.functions.versions import decimal_order
from depotlens.runtime.parallel import run_concurrently_ordered
from depotlens.runtime.scratch import materialize

# Patterns for listing lines and archive file names.
AUTHOR_LINE = r"(?s)^([A-Z0-9-]+)[ \t]+(.+)\z"
PACKAGE_LINE = r"^[^ \t]+[ \t]+[^ \t]+[ \t]+[^ \t/]+/[^ \t/]+\z"
ARCHIVE_SUFFIX = r"\.(?:tar\.gz|tar\.bz2|tgz|zip)\z"
TRAILING_VERSION = r"(?s)^.*(-v?[0-9].*)\z"

UNLISTED_AUTHOR_ID = -1


class PackageIndex(NamedTuple):
    """Tables that can replace ``src_auths``, ``src_dists`` and ``src_mods``.

    ``dists`` also includes the uploader's ``handle``, since unlisted authors are not in ``auths``.
    """

    auths: DataFrame
    dists: DataFrame
    mods: DataFrame

    def as_sources(self) -> dict[str, DataFrame]:
        return {
            "src_auths": self.auths,
            "src_dists": self.dists.drop("handle"),
            "src_mods": self.mods,
        }


def read_listing(spark: SparkSession, path: str, listing: str) -> DataFrame:
    """Read an optionally compressed download into the ``download_lines`` schema.

    ``path`` is a text file or a folder of part files ordered by name. A split of n bytes has at
    most n + 1 lines, so twice the split offset plus the row index within the task increases with
    file position. This preserves line order without any task reading the whole file.
    """
    lines = spark.read.text(path)
    file_names = F.lit(sorted(name.rpartition("/")[2] for name in lines.inputFiles()))
    part_number = F.array_position(
        file_names.cast("array<string>"), F.col("_metadata.file_name")
    )
    line_order = F.expr(
        f"2 * _metadata.file_block_start + monotonically_increasing_id() % {1 << 33}"
    )
    return lines.select(
        (F.shiftleft(F.greatest(part_number - 1, F.lit(0)), 44) + line_order).alias(
            "line_id"
        ),
        F.lit(listing).alias("listing"),
        F.col("value").alias("line"),
    )


def _filter_matching_lines(lines: DataFrame, listing: str, pattern: str) -> DataFrame:
    trimmed = F.btrim("line", F.lit(" \t")).alias("line")
    listing_df = lines.filter(F.col("listing") == listing).select("line_id", trimmed)
    return listing_df.filter(F.col("line").rlike(pattern))


def parse_authors(lines: DataFrame) -> DataFrame:
    """Parse author lines into (handle, fullname), keeping the last line for each handle."""
    return (
        _filter_matching_lines(lines, "authors", AUTHOR_LINE)
        .groupBy(F.regexp_extract("line", AUTHOR_LINE, 1).alias("handle"))
        .agg(
            F.max_by(F.regexp_extract("line", AUTHOR_LINE, 2), "line_id").alias(
                "fullname"
            )
        )
    )


def parse_packages(lines: DataFrame) -> DataFrame:
    """Parse valid package lines, deriving distribution name and version from the archive name."""
    stem = F.regexp_replace(F.substring_index("release", "/", -1), ARCHIVE_SUFFIX, "")
    return (
        _filter_matching_lines(lines, "packages", PACKAGE_LINE)
        .withColumn("tokens", F.regexp_extract_all("line", F.lit("[^ \t]+"), 0))
        .withColumn("release", F.get("tokens", 2))
        .withColumn("stem", stem)
        .withColumn("ending", F.regexp_extract("stem", TRAILING_VERSION, 1))
        .selectExpr(
            "line_id",
            "get(tokens, 0) AS mod_name",
            "nullif(get(tokens, 1), 'undef') AS mod_vers",
            "release",
            "left(stem, length(stem) - length(ending)) AS dist_name",
            "substring(nullif(ending, ''), 2) AS dist_vers",
        )
    )


def build_package_index(lines: DataFrame) -> PackageIndex:
    """Build the index from ``download_lines``, keeping the highest version of each distribution.

    Surrogate keys are generated per task and materialized immediately, so task retries cannot
    change them.
    """
    surrogate_key = F.monotonically_increasing_id()
    auths, packages = run_concurrently_ordered(
        lines.sparkSession,
        lambda: materialize(
            parse_authors(lines).select(surrogate_key.alias("auth_id"), "*")
        ),
        lambda: materialize(parse_packages(lines)),
    )
    dists = materialize(
        packages.select(
            "dist_name",
            F.struct(decimal_order("dist_vers"), "dist_vers", "release").alias("kept"),
        )
        .groupBy("dist_name")
        .agg(F.max("kept").alias("kept"))
        .withColumn("handle", F.substring_index("kept.release", "/", 1))
        .join(auths, "handle", "left")
        .select(
            surrogate_key.alias("dist_id"),
            "dist_name",
            "kept.dist_vers",
            F.substring_index("kept.release", "/", -1).alias("dist_file"),
            F.coalesce("auth_id", F.lit(UNLISTED_AUTHOR_ID)).alias("auth_id"),
            "handle",
        )
    )
    mods = (
        packages.groupBy("mod_name")
        .agg(F.max_by(F.struct("mod_vers", "dist_name"), "line_id").alias("last"))
        .select("mod_name", "last.*")
        .join(dists, "dist_name")
        .select("mod_name", "mod_vers", "dist_id")
    )
    return PackageIndex(auths, dists, mods)
