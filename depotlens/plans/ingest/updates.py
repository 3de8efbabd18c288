"""Jobs that incrementally update a stored table by writing only what changed.

Each job creates its table in ``output`` on the first run and merges into it on subsequent runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotlens.operators import staging, tables
from depotlens.operators.graph.metrics import (
    link_requirements,
    compute_metrics_by_state,
)
from depotlens.operators.graph.refresh import recompute_affected_metrics
from depotlens.plans.archive import Archive, Data
from depotlens.runtime.parallel import run_concurrently_ordered
from depotlens.runtime.scratch import materialize, output_folder
from depotlens.sinks.incremental import KeyedTable
from depotlens.sinks.snapshot import write_table
from depotlens.sources import documents, listings
from depotlens.sources.ratings import parse_ratings

METRICS_SCHEMA = "id bigint, distribution string, weight bigint, volatility bigint"
EDGES_SCHEMA = "src bigint, dst bigint, settled boolean"


def _open_target_table(
    initial_df: DataFrame, name: str, key: str, output: str | None
) -> KeyedTable:
    spark = initial_df.sparkSession
    table = KeyedTable(
        spark, f"{output_folder(spark, output, name)}/{name}", initial_df.schema, [key]
    )
    table.initialize(initial_df)
    return table


def apply_ratings(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Merge the loaded ratings and then the latest download into the ratings table.

    ``origin`` records which source, if any, last updated the row.
    """
    archive = Archive.open(spark, data)
    unrated = tables.with_distribution_defaults(archive.indexed)
    unrated = unrated.selectExpr(
        "distribution", "rating", "ratings", "'none' AS origin"
    )
    table = _open_target_table(unrated, "ratings", "distribution", output)
    downloaded = parse_ratings(archive["download_lines"]).filter("NOT malformed")
    batches = {
        "loaded": archive["src_ratings"],
        "download": downloaded.withColumnRenamed("line_id", "seq"),
    }
    for origin, batch in batches.items():
        matched = table.read().join(
            batch.select("distribution").distinct(), "distribution"
        )
        table.merge(
            tables.apply_ratings(matched, batch.withColumn("origin", F.lit(origin)))
        )
    return table.read()


def merge_index_update(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Sync the stored index with the mirror's listing and report the action per distribution."""
    archive = Archive.open(spark, data)
    output = output_folder(spark, output, "index")
    columns = ["distribution", "version", "release"]
    table, index = run_concurrently_ordered(
        spark,
        lambda: _open_target_table(
            archive.indexed.select(columns), "releases", "distribution", output
        ),
        lambda: listings.build_package_index(archive["download_lines"]),
    )
    old = table.read().toDF("distribution", "old_version", "old_release")
    mirror_releases = staging.stage_distribution(
        index.dists.drop("handle"), index.auths
    )
    new = mirror_releases.select(columns).toDF(
        "distribution", "new_version", "new_release"
    )
    action_expr = """CASE WHEN old_release IS NULL THEN 'insert'
                     WHEN new_release IS NULL THEN 'delete'
                     WHEN old_version <=> new_version AND old_release = new_release THEN 'keep'
                     ELSE 'update' END AS action"""
    joined = old.join(new, "distribution", "full")
    report = joined.selectExpr("distribution", action_expr, *joined.columns[1:])
    report = write_table(report, "release_changes", output)
    upserts = report.filter("action IN ('insert', 'update')")
    table.merge(
        upserts.selectExpr(
            "distribution", "new_version AS version", "new_release AS release"
        ),
        deletes=report.filter("action = 'delete'"),
    )
    return report


def module_changes(spark: SparkSession, data: Data) -> DataFrame:
    """List modules added, removed, moved or re-versioned on the mirror, with dependent counts."""
    archive = Archive.open(spark, data)
    index = listings.build_package_index(archive["download_lines"])
    old = archive.modules.toDF("module", "old_version", "old_distribution")
    mirror_modules = tables.build_module(index.mods, index.dists)
    new = mirror_modules.toDF("module", "new_version", "new_distribution")
    dependent_counts = archive.requirements.groupBy("module").agg(
        F.expr("count(DISTINCT id) AS users")
    )
    change_expr = """CASE WHEN old_distribution IS NULL THEN 'added'
                     WHEN new_distribution IS NULL THEN 'removed'
                     WHEN old_distribution <> new_distribution THEN 'moved'
                     WHEN NOT old_version <=> new_version THEN 'version' END"""
    return (
        old.join(new, "module", "full")
        .withColumn("change", F.expr(change_expr))
        .filter("change IS NOT NULL")
        .join(dependent_counts, "module", "left")
        .selectExpr(
            "module",
            "change",
            "old_distribution",
            "new_distribution",
            "old_version",
            "new_version",
            "coalesce(users, 0) AS required_by",
        )
    )


def merge_metadata_delta(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Replace all stored requirements of each release that has a parseable metadata document."""
    archive = Archive.open(spark, data)
    prebuilt = archive["src_meta_dependency"].withColumn("origin", F.lit("prebuilt"))
    valid_docs = documents.scan_documents(archive["meta_documents"]).filter("meta = 1")
    table, parsed_docs = run_concurrently_ordered(
        spark,
        lambda: _open_target_table(prebuilt, "requirements", "release", output),
        lambda: materialize(valid_docs),
    )
    new_requirements = documents.extract_meta_dependency(
        parsed_docs, archive["core_modules"]
    )
    table.merge(
        new_requirements.withColumn("origin", F.lit("document")), deletes=parsed_docs
    )
    return table.read()


def _links_by_state(archive: Archive, before: int, after: int) -> DataFrame:
    """Return links with the given ``states`` bits for before and after the metadata update."""
    vertices = archive.vertices
    parsed_docs = documents.scan_documents(archive["meta_documents"], releases=vertices)
    parsed_docs = materialize(parsed_docs.filter("meta = 1"))
    states_expr = f"IF(meta IS NULL, {before | after}, {before}) AS states"
    prebuilt = archive["src_meta_dependency"].join(parsed_docs, "release", "left")
    extracted = documents.extract_meta_dependency(parsed_docs).select(
        "release", "module", F.lit(after)
    )
    declared = prebuilt.selectExpr("release", "module", states_expr).union(extracted)
    requirements = staging.stage_requires(vertices, declared.filter("states <> 0"))
    links = link_requirements(requirements, archive["src_mods"], vertices)
    links_by_edge = links.groupBy("src", "dst", "distribution", "dependency")
    return materialize(links_by_edge.agg(F.bit_or("states").alias("states")))


def _merge_figures(table: KeyedTable, figures: DataFrame) -> DataFrame:
    """Upsert and return the metrics that changed. A null in ``figures`` keeps the stored value."""
    rename_map = {"weight": "old_weight", "volatility": "old_volatility"}
    old = table.read().withColumnsRenamed(rename_map)
    joined = figures.select("id", *rename_map).join(old, "id")
    joined = joined.withColumns(
        {
            new_col: F.coalesce(new_col, old_col)
            for new_col, old_col in rename_map.items()
        }
    )
    changed_metrics = joined.filter(
        "weight <> old_weight OR volatility <> old_volatility"
    )
    table.merge(changed_metrics)
    return changed_metrics.selectExpr(
        "distribution",
        "old_weight",
        "weight AS new_weight",
        "old_volatility",
        "volatility AS new_volatility",
    )


def refresh_graph_metrics(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Update stored weight and volatility from the mirror's documents and return the changes.

    Only documents of indexed releases are parsed. The first run computes metrics for the old and
    new graphs in one closure, since they share most paths, and stores the edges with the metrics.
    Later runs recompute only vertices upstream or downstream of an edge that has since changed.
    The index must be the same one that the stored metrics were computed from.
    """
    archive = Archive.open(spark, data)
    output = output_folder(spark, output, "graph_metrics")
    metrics_table = KeyedTable(spark, f"{output}/graph_metrics", METRICS_SCHEMA, ["id"])
    edges_table = KeyedTable(
        spark, f"{output}/graph_edges", EDGES_SCHEMA, ["src", "dst"]
    )
    if not (metrics_table.exists() and edges_table.exists()):
        links = _links_by_state(archive, before=0b10, after=0b01)
        vertex_states = archive.vertices.selectExpr(
            "id", "distribution", "explode(array(0, 1)) AS state"
        )
        metrics = materialize(compute_metrics_by_state(vertex_states, links, 2))
        metrics_table.initialize(metrics.filter("state = 1"))
        changed_metrics = _merge_figures(metrics_table, metrics.filter("state = 0"))
        edges_table.replace(
            links.filter("getbit(states, 0) = 1").withColumn("settled", F.lit(True))
        )
        return changed_metrics

    links = _links_by_state(archive, before=0b00, after=0b01)
    joined = edges_table.read().join(links, ["src", "dst"], "full")
    changed_edges = materialize(joined.filter("settled IS NOT TRUE OR states IS NULL"))
    # Mark changed edges as pending until the metrics are written, so a failed run can be recovered.
    edges_table.merge(changed_edges.withColumn("settled", F.lit(False)))
    metrics = recompute_affected_metrics(
        archive.vertices, links.drop("states"), changed_edges
    )
    changed_metrics = _merge_figures(metrics_table, materialize(metrics))
    edges_table.merge(
        changed_edges.filter("states IS NOT NULL").withColumn("settled", F.lit(True)),
        changed_edges,
    )
    return changed_metrics
