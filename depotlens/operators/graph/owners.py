"""Count each owner's transitive dependents that belong to other owners."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotlens.operators.graph.closure import (
    Closure,
    join_vertex_attributes,
    reachability,
)
from depotlens.operators.graph.propagation import reverse_edges
from depotlens.operators.graph.reach import Reachability
from depotlens.runtime.parallel import in_bounded_tasks
from depotlens.runtime.scratch import materialize


def _count_dependents_from_closure(
    vertex_owners: DataFrame, closure: Closure
) -> DataFrame:
    """Count dependents from the closure's pairs, keying each owner by their minimum vertex ID."""
    owners = vertex_owners.groupBy("owner").agg(
        F.expr("min(id) AS number"), F.expr("count(*) AS owned")
    )
    owners = materialize(owners)
    owner_keys = materialize(vertex_owners.join(owners, "owner").select("id", "number"))
    pairs = join_vertex_attributes(
        closure.pairs(), owner_keys.toDF("root", "user"), "root"
    )
    pairs = join_vertex_attributes(
        pairs, owner_keys.toDF("node", "number"), "node"
    ).filter("user <> number")
    counts = (
        in_bounded_tasks(pairs, closure.pair_count, "number", "user")
        .groupBy("number", "user")
        .agg(F.expr("count(DISTINCT root) AS works"))
        .groupBy("number")
        .agg(F.expr("sum(works) AS works"), F.expr("count(*) AS users"))
    )
    return owners.join(counts, "number", "left").selectExpr(
        "owner",
        "owned",
        "nvl(works, 0) AS dependents",
        "nvl(users, 0) AS dependent_owners",
    )


def _count_dependents_from_edges(
    vertex_owners: DataFrame, edges: DataFrame
) -> DataFrame:
    """Count dependents for a graph whose closure is too large to materialize.

    Each owner gets two virtual vertices in the reversed graph: a source linking to their vertices
    and a sink that those link to. Distinct dependents and owners then reduce to vertex counts.
    """
    virtual_id_exprs = (
        f"xxhash64('{role}', owner) AS as_{role}" for role in ("owner", "dependent")
    )
    vertex_owners = vertex_owners.selectExpr("id", "owner", *virtual_id_exprs)
    ownership_edges = vertex_owners.selectExpr(
        "stack(2, as_owner, id, id, as_dependent)"
    )
    reach = Reachability.of(
        reverse_edges(edges).select("src", "dst").union(ownership_edges)
    )
    facts = vertex_owners.selectExpr(
        "stack(2, id, 1L, 0L, as_dependent, 0L, 1L) AS (id, works, users)"
    )
    totals = reach.totals(facts.distinct(), {"works": "sum", "users": "sum"})
    owners = vertex_owners.groupBy("owner", F.expr("as_owner AS id")).count()
    return owners.join(totals, "id").selectExpr(
        "owner",
        "count AS owned",
        "works - count AS dependents",
        "users - 1 AS dependent_owners",
    )


def count_dependents_by_owner(vertex_owners: DataFrame, edges: DataFrame) -> DataFrame:
    """Return (owner, owned, dependents, dependent_owners), given each vertex's (id, owner).

    Dependents are the distinct vertices of other owners that reach any of the owner's vertices.
    """
    closure = reachability(edges.selectExpr("src", "dst", "1L AS graphs"))
    if closure.grow_while_sparse():
        return _count_dependents_from_closure(vertex_owners, closure)
    return _count_dependents_from_edges(vertex_owners, closure.edges())
