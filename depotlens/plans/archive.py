"""An archive's source tables and the derived tables shared across jobs."""

from __future__ import annotations

import datetime as dt
import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotlens.operators import staging, tables
from depotlens.operators.graph import metrics
from depotlens.operators.sieve import BloomFilter
from depotlens.operators.skew import max_group_size, splittable
from depotlens.runtime.scratch import (
    Stored,
    current_scope,
    materialize,
    store,
    storing_in,
)
from depotlens.sources.catalog import Sources

# Default as-of date for reports.
REPORT_DATE = dt.date(2025, 1, 1)
# The attributes that cache an archive's graph state, and the sources they are derived from.
_GRAPH_STATE = (
    *("_vertex_table", "vertices", "indexed_releases", "indexed_versions"),
    *("requirements", "_requirements_stored", "stored_edges", "graph_metrics"),
)
_GRAPH_SOURCES = {"src_auths", "src_dists", "src_mods", "src_meta_dependency"}


class Archive:
    """Source and derived tables. Jobs given the same instance reuse its materialized results."""

    def __init__(self, sources: Sources):
        self.spark = sources.spark
        self.sources = sources
        self._requirements_stored = False
        # Materialized tables must live as long as the archive, whichever job requests them first.
        self._scope = current_scope.get()

    @classmethod
    def open(cls, spark: SparkSession, data: Data) -> Archive:
        if isinstance(data, Archive):
            return data
        return cls(
            data if isinstance(data, Sources) else Sources.in_folder(spark, str(data))
        )

    def __getitem__(self, source: str) -> DataFrame:
        return self.sources[source]

    def replace(self, **sources: DataFrame) -> Archive:
        """Return a copy with the given sources replaced, reusing the cached graph if unaffected."""
        other = Archive(self.sources.replace(**sources))
        if _GRAPH_SOURCES.isdisjoint(sources) and self._outlasts(other):
            vars(other).update(
                {attr: vars(self)[attr] for attr in _GRAPH_STATE if attr in vars(self)}
            )
        return other

    def _outlasts(self, other: Archive) -> bool:
        scope = other._scope
        while scope and scope is not self._scope:
            scope = scope.outer
        return scope is self._scope

    def _stored(self, df: DataFrame) -> DataFrame:
        with storing_in(self._scope):
            return materialize(df)

    @cached_property
    def indexed(self) -> DataFrame:
        """(id, distribution, version, author, release) per distribution with a known author."""
        return staging.stage_distribution(self["src_dists"], self["src_auths"])

    @cached_property
    def _vertex_table(self) -> Stored:
        with storing_in(self._scope):
            return store(self.indexed, count="count(*)")

    @cached_property
    def vertices(self) -> DataFrame:
        """A materialized copy of ``indexed``, for jobs that read it repeatedly."""
        return self._vertex_table.rows

    @property
    def vertex_count(self) -> int:
        return self._vertex_table["count"]

    @cached_property
    def indexed_releases(self) -> BloomFilter:
        """Bloom filter of indexed releases, used to prune most superseded releases before joins."""
        with storing_in(self._scope):
            return BloomFilter(self.vertices.select("release"), self.vertex_count)

    @cached_property
    def indexed_versions(self) -> BloomFilter:
        """Like ``indexed_releases``, but keyed by distribution and version."""
        keys = self.vertices.select("distribution", "version")
        with storing_in(self._scope):
            return BloomFilter(keys, self.vertex_count)

    @cached_property
    def licensed(self) -> DataFrame:
        """``indexed`` with the ``meta`` flag and ``license`` from each release's last scan."""
        with_defaults = tables.with_distribution_defaults(self.indexed)
        with_meta = tables.apply_meta(with_defaults, self["src_meta_distribution"])
        return with_meta.select(*self.indexed.columns, "meta", "license")

    @cached_property
    def modules(self) -> DataFrame:
        return tables.build_module(self["src_mods"], self["src_dists"])

    @cached_property
    def requirements(self) -> DataFrame:
        """The raw requirements declared by indexed releases."""
        prefiltered = self.indexed_releases.sift(self["src_meta_dependency"], "release")
        return staging.stage_requires(self.vertices, prefiltered).drop("release")

    def store_requirements(self) -> None:
        """Materialize ``requirements`` so the largest source is scanned and joined only once."""
        if not self._requirements_stored:
            self.requirements = self._stored(self.requirements)
            self._requirements_stored = True

    @cached_property
    def cleaned_requirements(self) -> DataFrame:
        return staging.clean_requires(self.requirements)

    @cached_property
    def unmet_requirements(self) -> DataFrame:
        """Requirements on modules that neither a distribution nor the language core provides."""
        available = self.modules.select("module").union(
            self["core_modules"].select("module")
        )
        required = self.requirements.filter("module IS NOT NULL")
        return splittable(required.join(available, "module", "left_anti"), "module")

    @cached_property
    def links(self) -> DataFrame:
        """The requirements that link one indexed distribution to another."""
        return metrics.link_requirements(
            self.requirements, self["src_mods"], self.vertices
        )

    @cached_property
    def declared_count(self) -> int:
        """The requirement count across all releases, used to size the aggregation of links."""
        return self["src_meta_dependency"].count()

    @cached_property
    def edges(self) -> DataFrame:
        return metrics.dependency_edges(self.links, self.declared_count)

    @cached_property
    def stored_edges(self) -> DataFrame:
        return self._stored(self.edges)

    @cached_property
    def graph_metrics(self) -> DataFrame:
        with storing_in(self._scope):
            return metrics.graph_metrics(
                self.vertices, self.links, count=self.declared_count
            )

    @cached_property
    def dated_uploads(self) -> DataFrame:
        """(release, distribution, version, author, released) per release with an upload time."""
        return staging.deduplicate_uploads(self["src_uploads"]).filter(
            "released IS NOT NULL"
        )

    @cached_property
    def longest_history(self) -> int:
        """The maximum uploads per distribution, an upper bound on its releases and versions."""
        return max_group_size(self["src_uploads"].filter("dist IS NOT NULL"), "dist")

    @cached_property
    def tickets(self) -> DataFrame:
        """The open tickets of indexed distributions."""
        return tables.build_ticket(self["src_tickets"], self.indexed)

    def with_open_tickets(self, distributions: DataFrame) -> DataFrame:
        """Add each distribution's ``open_tickets`` count."""
        grouped = staging.filter_open_tickets(self["src_tickets"]).groupBy(
            "distribution"
        )
        counts = grouped.agg(F.expr("count(*) AS open_tickets"))
        return distributions.join(counts, "distribution", "left").fillna(
            0, ["open_tickets"]
        )

    def with_test_results(self, distributions: DataFrame) -> DataFrame:
        """Add the ``pass`` and ``fail`` totals for each row's distribution and version."""
        totals = staging.aggregate_test_results(self["src_testers"])
        joined = distributions.join(totals, ["distribution", "version"], "left")
        return joined.fillna(0, ["pass", "fail"])

    def with_names(self, df: DataFrame, **columns: str) -> DataFrame:
        """Resolve ids to names: ``src="distribution"`` replaces ``src`` with that name column."""
        for id_column, name_column in columns.items():
            names = self.vertices.selectExpr(
                f"id AS {id_column}", "distribution AS _name"
            )
            df = df.join(names, id_column).selectExpr(
                *(
                    f"_name AS {name_column}" if c == id_column else f"`{c}`"
                    for c in df.columns
                )
            )
        return df


Data = str | os.PathLike | Sources | Archive
