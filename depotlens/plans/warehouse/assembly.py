"""Query plans that build the six warehouse tables from an archive's sources."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from depotlens.functions.text import release_key
from depotlens.operators import staging, tables
from depotlens.operators.skew import splittable
from depotlens.plans.archive import Archive
from depotlens.runtime.parallel import run_concurrently, run_concurrently_ordered
from depotlens.runtime.scratch import materialize, store, store_if_needed
from depotlens.sources import documents, listings
from depotlens.sources.ratings import read_ratings_file


def enrich_distributions(archive: Archive, ratings: bool = True) -> DataFrame:
    """Enrich indexed distributions with their upload date, metadata and, optionally, rating."""
    prefilter = archive.indexed_releases.sift
    uploads = prefilter(archive["src_uploads"], release_key("author", "filename"))
    enriched_df = (
        tables.with_distribution_defaults(archive.vertices)
        .transform(tables.enrich_uploaded, staging.stage_uploads(uploads))
        .transform(
            tables.apply_meta, prefilter(archive["src_meta_distribution"], "release")
        )
    )
    return (
        tables.apply_ratings(enriched_df, archive["src_ratings"])
        if ratings
        else enriched_df
    )


def unmeasured_distributions(archive: Archive, ratings: bool = True) -> DataFrame:
    """Build the distribution rows with their ``id``, leaving weight and volatility at 0.

    Neither metric is ever null or part of a key, so these rows validate the same as the final ones.
    """
    testers = archive.indexed_versions.sift(archive["src_testers"], "dist", "version")
    test_results = tables.enrich_testers(
        archive.vertices, staging.stage_testers(testers)
    )
    test_counts = test_results.select("id", "pass", "fail", "unknown", "na")
    distributions = splittable(enrich_distributions(archive, ratings), "id").join(
        test_counts, "id"
    )
    return distributions.select("id", *tables.LAYOUTS["distribution"].columns)


def with_graph_metrics(
    base_df: DataFrame, metrics: DataFrame, vertex_count: float = 0
) -> DataFrame:
    enriched_df = tables.apply_graph_metrics(base_df, metrics, vertex_count)
    return enriched_df.select(*tables.LAYOUTS["distribution"].columns)


def distribution_table(archive: Archive, ratings: bool = True) -> DataFrame:
    """Build the final distribution table.

    Graph metrics take many short iterations, so the other columns are computed concurrently.
    """
    # Planning the requirements materializes the vertices and prefilter that both branches use.
    requirements = archive.requirements
    base_df, metrics = run_concurrently_ordered(
        requirements.sparkSession,
        lambda: materialize(unmeasured_distributions(archive, ratings)),
        lambda: archive.graph_metrics,
    )
    return with_graph_metrics(base_df, metrics, archive.vertex_count)


def build_dependency_table(
    archive: Archive, modules: DataFrame | None = None
) -> DataFrame:
    """Resolve requirements to their providers and aggregate them per phase.

    Pass the archive's ``modules`` if they are already materialized.
    """
    modules = archive.modules if modules is None else modules
    resolved = staging.resolve_requirements(archive.cleaned_requirements, modules)
    return tables.build_dependency(resolved)


def assemble_tables(
    archive: Archive,
    names: Sequence[str] = tuple(tables.LAYOUTS),
    ratings: bool = True,
    closed_statuses: Sequence[str] = staging.CLOSED_STATUSES,
    measured: bool = True,
) -> dict[str, DataFrame]:
    """Materialize the named tables in scratch space so validation and writes see the same data.

    If ``measured`` is False, skip graph metrics and use ``unmeasured_distributions``.
    """
    reuse_modules = {"module", "dependency"} <= set(names)
    modules, _ = run_concurrently_ordered(
        archive.spark,
        lambda: materialize(archive.modules) if reuse_modules else archive.modules,
        archive.store_requirements,
    )
    indexed = archive.vertices
    build_distributions = distribution_table if measured else unmeasured_distributions
    builders = {
        "author": lambda: tables.build_author(archive["src_auths"]),
        "distribution": lambda: build_distributions(archive, ratings),
        "module": lambda: modules,
        "requires": lambda: tables.build_requires(archive.cleaned_requirements),
        "dependency": lambda: build_dependency_table(archive, modules),
        "ticket": lambda: tables.build_ticket(
            archive["src_tickets"], indexed, closed_statuses
        ),
    }
    jobs = {
        name: lambda build=builders[name]: store_if_needed(build()).rows
        for name in names
    }
    return run_concurrently(archive.spark, jobs)


def with_mirror_sources(
    archive: Archive, own_index: bool, own_metadata: bool
) -> Archive:
    """Replace the prebuilt index, metadata or both with sources built from a mirror."""

    def build_index() -> dict[str, DataFrame]:
        index = listings.build_package_index(archive["download_lines"])
        return index._replace(mods=materialize(index.mods)).as_sources()

    def extract_metadata() -> dict[str, DataFrame]:
        parsed_docs = materialize(documents.scan_documents(archive["meta_documents"]))
        metadata = documents.extract_meta_distribution(parsed_docs)
        requirements = documents.extract_meta_dependency(
            parsed_docs, archive["core_modules"]
        )
        return {"src_meta_distribution": metadata, "src_meta_dependency": requirements}

    steps = [
        step
        for step, enabled in (
            (build_index, own_index),
            (extract_metadata, own_metadata),
        )
        if enabled
    ]
    for sources in run_concurrently_ordered(archive.spark, *steps):
        archive = archive.replace(**sources)
    return archive


def with_ratings_file(archive: Archive, path: str | None) -> tuple[Archive, int]:
    """Replace ratings from ``path``, if given, and return the archive and malformed row count."""
    if path is None:
        return archive, 0
    ratings = read_ratings_file(archive.spark, path, strict=False)
    ratings = store(
        ratings.withColumnRenamed("line_id", "seq"), malformed="count_if(malformed)"
    )
    return archive.replace(src_ratings=ratings.rows), ratings["malformed"]
