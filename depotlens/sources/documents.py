"""Extract the distribution and dependency tables from each release's raw metadata document."""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from depotlens.runtime.parallel import spread
from depotlens.sources import markup

# Pickle the parser module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(markup)


def scan_documents(
    documents: DataFrame, releases: DataFrame | None = None
) -> DataFrame:
    """Parse documents into (release, meta, meta_license, requirements).

    If ``releases`` is given, only the documents of those releases are parsed.
    """
    raw_df = spread(documents.select("release", "format", "text"))
    if releases is not None:
        raw_df = raw_df.join(releases, "release", "left_semi")
    return raw_df.mapInArrow(markup.scan_batches, from_arrow_schema(markup.SCAN_SCHEMA))


def extract_meta_distribution(parsed_df: DataFrame) -> DataFrame:
    """Return the document parse status and declared license of each release.

    Each release has one document, so ``seq`` only needs to be unique.
    """
    seq = F.monotonically_increasing_id().alias("seq")
    return parsed_df.select(seq, "release", "meta", "meta_license")


def extract_meta_dependency(
    parsed_df: DataFrame, core_modules: DataFrame | None = None
) -> DataFrame:
    """Return one row per requirement; ``core`` is set for modules shipped with the language."""
    requirements = parsed_df.select("release", F.inline("requirements"))
    if core_modules is None:
        requirements = requirements.withColumn("core", F.lit(None).cast("double"))
    else:
        requirements = requirements.join(core_modules, "module", "left")
    return requirements.select("release", "module", "version", "phase", "core")
