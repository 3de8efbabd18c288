"""Near-duplicate document grouping with a multi-index Hamming join on MinHash signatures.

Two documents match if their signatures are within the scheme's maximum distance and their full
shingle sets meet the Jaccard similarity threshold. The result is the exact connected components of
the match graph, computed without enumerating every pair in a large group of duplicates:

1. Deduplicate identical shingle sets into a single node.
2. Compare each node with the nearest leaders of its shared probe keys. This merges most of each
   group into one component (the ``part`` column) with a constant number of comparisons per node.
3. Pair up components that still share a probe key. For hot keys, such as those of templated pages,
   use prefix filtering instead: block on the rarest shingles, which matching sets are guaranteed
   to share (Xiao et al., 2008). Discard a pair if exact bounds on its signatures or shingle sets
   rule out a match.
4. Prune nodes that overlap too little with the union of a large component's shingles. Each outlier
   near a large group then costs one comparison rather than one per member.
5. Compare the remaining nodes of each component pair in tiles of bounded size. Each tile emits at
   most one edge per pair.

In each comparison, ``host`` is the target component and ``guest`` is a component checked against it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotlens.llm.batches import (
    Columns,
    select_id_and_text,
    in_shards,
    map_groups,
    map_texts,
    save,
    shard_count,
    text_column,
    default_partition_count,
    with_text_columns,
)
from depotlens.llm.kernels.ragged import (
    owners,
    concat_ranges,
    run_bounds,
    slice_by_size,
)
from depotlens.llm.kernels.signatures import (
    HammingScheme,
    ShingleSets,
    differing_bits,
    distances,
    to_binary,
    to_matrix,
)
from depotlens.operators.graph.components import connected_components
from depotlens.operators.skew import splittable
from depotlens.runtime.scratch import scratch_scope

DEFAULT_SCHEME = HammingScheme()
MAX_MISS_PROBABILITY = 1e-3
LEADERS_TRIED = 3
# A probe key shared by more components than this is hot, and they are flagged as ``crowded``.
CROWD_PARTS = 8
SIGNATURE_BATCH_SIZE = 4096
PAIR_BATCH_SIZE = 1 << 13
# Approximate size of each side of a tile, in components or in bytes of text.
TILE_PARTS = 512
TILE_BYTES = 1 << 17
# Shingles take several times the space of their text, so building their union only pays off for
# hosts that span at least this many tiles.
POOLING_TILES = 8
ASSIGNMENTS_PER_SHARD = 40_000
# The first row in this sort order is the group's representative.
ROW_ORDER = "doc_id IS NULL AS unnamed, doc_id, text_hash"


@dataclass(frozen=True)
class _SimilarityMatcher:
    """Document matching criteria and the executor-side functions that apply them."""

    shingle_words: int
    percent: int
    scheme: HammingScheme

    def sketch(self, texts: pa.Array) -> Columns:
        sets = ShingleSets.of(texts, self.shingle_words)
        return [
            sets.sizes,
            to_binary(sets.fingerprints()),
            to_binary(self.scheme.signatures(sets)),
        ]

    def outline(self, texts: pa.Array) -> Columns:
        sets = ShingleSets.of(texts, self.shingle_words)
        return [sets.sizes, to_binary(sets.parities())]

    def _probes(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (probe keys, ids) for (id, signature) rows, ``SIGNATURE_BATCH_SIZE`` at a time."""
        for batch in batches:
            for offset in range(0, len(batch), SIGNATURE_BATCH_SIZE):
                ids, signatures = batch.slice(offset, SIGNATURE_BATCH_SIZE).columns
                keys = self.scheme.probes(to_matrix(signatures))
                yield keys.ravel(), np.repeat(ids.to_numpy(), keys.shape[1])

    def part_probes(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for keys, components in self._probes(batches):
            yield pa.record_batch({"key": keys, "part": components})

    def node_probes(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield (key, node), emitting only each batch's smallest node id under a probe key.

        Other nodes in the batch with that probe key are grouped with this leader under a negative
        key derived from its id. This keeps a hot key from sending all its nodes to one task.
        """
        for keys, nodes in self._probes(batches):
            order = np.argsort(keys)
            keys, nodes = keys[order], nodes[order]
            bounds = run_bounds(keys)
            leaders = np.minimum.reduceat(nodes, bounds[:-1])
            yield pa.record_batch({"key": keys[bounds[:-1]], "node": leaders})
            run_ids = owners(np.diff(bounds))
            is_shared = (np.diff(bounds) > 1)[run_ids]
            rekeyed = pa.table(
                {"key": ~leaders[run_ids[is_shared]], "node": nodes[is_shared]}
            )
            yield from rekeyed.group_by(["key", "node"], use_threads=False).aggregate(
                []
            ).to_batches()

    def close_parts(self, shard: pa.Table) -> Columns:
        """Return (guest, host) pairs of each ``lead`` component and its possible matches in a tile.

        The symmetric difference of matching sets is at most (100 - percent) / (100 + percent) of
        their combined size. The larger component is the host.
        """
        tile_key = ("key", "low", "high")
        shard = shard.sort_by(
            [*((name, "ascending") for name in tile_key), ("lead", "descending")]
        )
        cols = {name: shard[name].to_numpy() for name in shard.column_names}
        centres = to_matrix(shard["centre"])
        parities = to_matrix(shard["centre_parity"])
        tile_bounds = run_bounds(*(cols[name] for name in tile_key))
        rows = np.arange(len(shard))
        pair_counts = (
            np.repeat(tile_bounds[1:], np.diff(tile_bounds)) - rows - 1
        ) * cols["lead"]
        candidates = []
        for chunk in slice_by_size(pair_counts, PAIR_BATCH_SIZE):
            a = np.repeat(rows[chunk], pair_counts[chunk])
            b = concat_ranges(rows[chunk] + 1, pair_counts[chunk])
            should_compare = (cols["side"][a] != cols["side"][b]) | (
                cols["low"][a] == cols["high"][a]
            )
            pairs = np.array([a, b])[:, should_compare]
            lower_bound = distances(*centres[pairs]) - cols["radius"][pairs].sum(axis=0)
            pairs = pairs[:, lower_bound <= self.scheme.max_distance]
            lower_bound = differing_bits(*parities[pairs]) - cols["spread"][pairs].sum(
                axis=0
            )
            max_shingles = cols["n_shingles"][pairs].sum(axis=0)
            pairs = pairs[
                :,
                (100 + self.percent) * lower_bound
                <= (100 - self.percent) * max_shingles,
            ]
            size_order = np.lexsort((cols["part"][pairs], cols["size"][pairs]), axis=0)
            candidates.append(
                np.take_along_axis(cols["part"][pairs], size_order, axis=0)
            )
        return list(np.unique(np.concatenate(candidates, axis=1), axis=1))

    def _shingles(self, batch: pa.RecordBatch) -> pa.Table:
        """Explode each row's text into one row per distinct shingle."""
        sets = ShingleSets.of(batch["text"], self.shingle_words)
        row_indices = owners(sets.sizes)
        id_cols = {name: batch[name].take(row_indices) for name in ("host", "node")}
        return pa.table(
            id_cols
            | {"shingle": sets.hashes.view(np.int64), "size": sets.sizes[row_indices]}
        )

    def shingles(self, batch: pa.RecordBatch) -> Columns:
        """Return (host, node, shingle, size), where ``size`` is the node's shingle count."""
        return [column.to_numpy() for column in self._shingles(batch).columns]

    def guest_shingles(self, batch: pa.RecordBatch) -> Columns:
        return self.shingles(batch)[:-1]

    def pooled_shingles(self, batch: pa.RecordBatch) -> Columns:
        """Return (host, shingle, size of the host's smallest set containing that shingle)."""
        grouped = self._shingles(batch).group_by(["host", "shingle"], use_threads=False)
        grouped = grouped.aggregate([("size", "min")])
        return [grouped[name].to_numpy() for name in ("host", "shingle", "size_min")]

    def confirm(self, tile: pa.Table) -> Columns:
        """Return a (src, dst) edge for each guest component in the tile that matches a host node."""
        host = tile["host"][0].as_py()
        components = tile["part"].to_numpy()
        sets = ShingleSets.of(tile["text"].combine_chunks(), self.shingle_words)
        signatures = to_matrix(tile["signature"])
        host_rows = np.flatnonzero(components == host)
        host_signatures = signatures[host_rows]
        matched = {host}
        for row, component in enumerate(components.tolist()):
            if component in matched:
                continue
            dists = distances(signatures[row], host_signatures)
            nearest = host_rows[
                np.argsort(dists)[: np.sum(dists <= self.scheme.max_distance)]
            ]
            chunks = (chunk for chunk in (nearest[:4], nearest[4:]) if len(chunk))
            if any(sets.similar(row, chunk, self.percent).any() for chunk in chunks):
                matched.add(component)
        return [sorted(matched - {host}), [host] * (len(matched) - 1)]


def _distance(left: str, right: str, metric: Callable = distances) -> Column:
    def sketch_distance(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array(metric(to_matrix(a), to_matrix(b)))

    return F.arrow_udf(sketch_distance, "int")(left, right)


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Create one node per distinct non-empty shingle set, keeping its first row by ``ROW_ORDER``."""
    representative = F.expr(f"min(struct({ROW_ORDER}, signature)) AS least")
    sets = sketches.filter("n_shingles > 0").groupBy("fingerprint").agg(representative)
    return sets.select(
        F.monotonically_increasing_id().alias("node"), "fingerprint", "least.*"
    )


def _build_leader_edges(nodes: DataFrame, matcher: _SimilarityMatcher) -> DataFrame:
    """Return (node, host) edges that connect nodes sharing a probe key through their leaders."""
    signatures = nodes.select("node", "signature")
    probes = signatures.mapInArrow(matcher.node_probes, "key long, node long")
    edges = probes.select(
        "node", F.min("node").over(Window.partitionBy("key")).alias("host")
    )
    return edges.filter("node <> host").distinct()


def _with_texts(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    node_keys = nodes.selectExpr(
        "node", "signature", "doc_id AS id", "text_hash AS hash"
    )
    joined = texts.join(node_keys, F.expr("doc_id <=> id AND text_hash = hash"))
    with_size = joined.select(
        "node", "signature", "text", F.octet_length("text").alias("size")
    )
    return with_size.dropDuplicates(["node"])


def _compute_tile_grids(seats: DataFrame, matcher: _SimilarityMatcher) -> DataFrame:
    """Return the tile grid dimensions (host, height, width) of each host that has guests.

    Guest nodes determine the height, and the host's own nodes determine the width.
    """

    def build_slice_count_sql(condition: str) -> str:
        total_bytes = f"sum(size + {matcher.scheme.length}) FILTER (WHERE {condition})"
        return f"int(least(ceil({total_bytes} / {TILE_BYTES}), count_if({condition})))"

    grids = seats.groupBy("host").agg(
        F.expr(f"{build_slice_count_sql('part <> host')} AS height"),
        F.expr(f"{build_slice_count_sql('part = host')} AS width"),
    )
    return splittable(grids.filter("height > 0"), "host")


def _prune_assignments(
    seats: DataFrame, candidates: DataFrame, matcher: _SimilarityMatcher
) -> DataFrame:
    """Drop assignments to large hosts where the guest cannot match any of the host's nodes.

    A guest's overlap with any host node is at most its overlap with the union of the host's
    shingles, and any node it overlaps is at least as large as the smallest set containing a shared
    shingle. This gives an upper bound on similarity, so pruning never loses a match.
    """
    seats = save(seats).rows
    large_hosts = _compute_tile_grids(seats, matcher).filter(
        f"width >= {POOLING_TILES} AND height > 1"
    )
    large_hosts = save(large_hosts, count="count(*)")
    if not large_hosts["count"]:
        return seats
    texts = seats.join(large_hosts.rows, "host", "left_semi").join(candidates, "node")
    host_texts, guest_texts = (
        texts.filter(condition).select("host", "node", "text")
        for condition in ("part = host", "part <> host")
    )
    host_shingles = map_texts(
        host_texts, matcher.pooled_shingles, "host long, shingle long, size long"
    )
    host_shingles = host_shingles.groupBy("host", "shingle").agg(
        F.min("size").alias("size")
    )
    min_union_size = "count(*) + greatest(min(size) - count(size), 0)"
    below_threshold = (
        map_texts(
            guest_texts, matcher.guest_shingles, "host long, node long, shingle long"
        )
        .join(
            splittable(host_shingles, "shingle").hint("merge"),
            ["host", "shingle"],
            "left",
        )
        .groupBy("host", "node")
        .agg(
            F.expr(
                f"100 * count(size) < {matcher.percent} * ({min_union_size}) AS hopeless"
            )
        )
        .filter("hopeless")
    )
    return seats.join(below_threshold, ["host", "node"], "left_anti")


def _verify_links(
    seats: DataFrame, candidates: DataFrame, matcher: _SimilarityMatcher
) -> DataFrame:
    """Return verified (src, dst) edges between components.

    ``seats`` holds (host, part, node, size) assignments for each host's own nodes and its guests.
    """
    seats = save(seats).rows
    guest_tiles = "transform(sequence(0, width - 1), x -> struct(pmod(hash(node), height) AS y, x))"
    host_tiles = "transform(sequence(0, height - 1), y -> struct(y, pmod(hash(node), width) AS x))"
    node_tiles = f"inline(if(part = host, {host_tiles}, {guest_tiles})) AS (y, x)"
    tiles = seats.join(_compute_tile_grids(seats, matcher), "host").selectExpr(
        "*", node_tiles
    )
    # Distribute each host's tiles round-robin, as hash partitioning would give some tasks several.
    n_partitions = default_partition_count(seats)
    partition_id = (
        f"int(pmod(hash(host) + bigint(y) * width + x, {n_partitions})) AS task"
    )
    grouped_tiles = (
        tiles.selectExpr(partition_id, "host", "y", "x", "part", "node")
        .join(candidates.select("node", "signature", "text"), "node")
        .repartitionById(n_partitions, "task")
        .groupBy("task", "host", "y", "x")
    )
    return map_groups(grouped_tiles, matcher.confirm, "src long, dst long")


def _assign_to_leaders(
    leader_edges: DataFrame, candidates: DataFrame, max_distance: int
) -> DataFrame:
    """Assign each node to its nearest leaders, treating every node as a singleton component."""
    leaders = candidates.selectExpr(
        "node AS host", "signature AS other", "size AS host_size"
    )
    nearest = (
        leader_edges.join(leaders, "host")
        .join(candidates.drop("text"), "node")
        .withColumn("distance", _distance("signature", "other"))
        .withColumn(
            "rank",
            F.expr("row_number() OVER (PARTITION BY node ORDER BY distance, host)"),
        )
        .filter(f"rank <= {LEADERS_TRIED} AND distance <= {max_distance}")
    )
    assignments = nearest.selectExpr(
        "host", "stack(2, node, size, host, host_size) AS (node, size)"
    )
    return assignments.distinct().selectExpr("host", "node AS part", "node", "size")


def _merge_components(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Relabel each ``part`` in ``members`` with the smallest id reachable through ``edges``."""
    labels = save(connected_components(edges).toDF("part", "label")).rows
    min_ids = labels.groupBy("label").agg(F.min("part").alias("least"))
    id_mapping = labels.join(splittable(min_ids, "label"), "label").drop("label")
    joined = members.join(id_mapping, "part", "left")
    return joined.withColumn("part", F.coalesce("least", "part")).drop("least")


def _build_prefix_filter_keys(
    nodes: DataFrame, matcher: _SimilarityMatcher
) -> DataFrame:
    """Return (key, part, lead) such that matching components share a key where one is ``lead``.

    With shingles globally ordered by ascending frequency, the intersection of two matching sets
    lies entirely at or after their first shared shingle. For threshold t, it covers at least t of
    either set and 2t / (1 + t) of the smaller one, which is flagged as ``lead``. Shingles unique to
    one component sort first.
    """
    schema = "part long, node long, key long, size long"
    shingles = map_texts(
        nodes.selectExpr("part AS host", "node", "text"), matcher.shingles, schema
    )
    shingles = save(shingles).rows
    frequencies = shingles.groupBy("key").agg(
        F.count("*"), F.min("part") < F.max("part")
    )
    frequencies = save(
        frequencies.toDF("key", "holders", "shared").filter("shared")
    ).rows
    remaining = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("holders"), "key")
    )
    percent = matcher.percent
    return (
        shingles.join(frequencies, "key")
        .withColumn("remaining", remaining.cast("long"))
        .filter(f"100 * remaining >= {percent} * size")
        .groupBy("key", "part")
        .agg(
            F.expr(
                f"bool_or({100 + percent} * remaining >= {2 * percent} * size) AS lead"
            )
        )
    )


def _build_blocking_keys(
    members: DataFrame, candidates: DataFrame, matcher: _SimilarityMatcher
) -> DataFrame:
    """Return (key, part, lead). Components sharing a key are compared if either is ``lead`` for it.

    A component without hot keys is ``lead`` for all its probe keys. Components with hot keys are
    paired with each other by prefix filtering on their shingles.
    """
    probes = members.select("part", "signature")
    probes = probes.mapInArrow(matcher.part_probes, "key long, part long").distinct()
    shared_keys = probes.groupBy("key").count().filter("count > 1")
    shared_keys = shared_keys.selectExpr("key", f"count > {CROWD_PARTS} AS crowded")
    # Spark estimates the probes to be no larger than their signatures and might broadcast them.
    probes = probes.join(splittable(shared_keys, "key").hint("merge"), "key")
    probes = save(probes, crowded="count_if(crowded)")
    cold_keys = probes.rows.filter("NOT crowded").select("key", "part")
    if not probes["crowded"]:
        return cold_keys.withColumn("lead", F.lit(True))
    hot_components = save(
        probes.rows.filter("crowded").select("part", "crowded").distinct()
    ).rows
    nodes = (
        members.select("node", "part")
        .join(hot_components, "part")
        .join(candidates, "node")
    )
    cold_keys = cold_keys.join(hot_components, "part", "left").selectExpr(
        "key", "part", "crowded IS NULL AS lead"
    )
    return save(cold_keys.union(_build_prefix_filter_keys(nodes, matcher))).rows


def _compute_bounding_balls(members: DataFrame) -> DataFrame:
    """Compute each component's bounding ball around its root node's signature and parity."""
    centres = members.filter("node = part")
    centres = centres.selectExpr(
        "part", "signature AS centre", "parity AS centre_parity"
    )
    max_exprs = (F.max(name).alias(name) for name in ("radius", "spread", "n_shingles"))
    extents = (
        splittable(members.join(centres, "part"), "part")
        .withColumn("radius", _distance("signature", "centre"))
        .withColumn("spread", _distance("parity", "centre_parity", differing_bits))
        .groupBy("part")
        .agg(*max_exprs, F.sum("size").alias("size"))
    )
    return extents.join(centres, "part")


def _find_candidate_component_pairs(
    blocking_keys: DataFrame, members: DataFrame, matcher: _SimilarityMatcher
) -> DataFrame:
    """Return (guest, host) pairs of components that share a blocking key and may match.

    Each key's components are split into slices, with ``lead`` components in the first few. A tile
    pairs two slices, at least one of which has leads. Two non-lead components are never compared.
    """
    count_exprs = F.count("*").alias("parts"), F.count_if("lead").alias("leads")
    grids = blocking_keys.groupBy("key").agg(*count_exprs)
    grids = grids.filter("parts > 1 AND leads > 0").selectExpr(
        "key",
        "parts",
        f"int(ceil(parts / {TILE_PARTS})) AS slices",
        f"int(ceil(leads / {TILE_PARTS})) AS led",
    )
    grids = save(grids, seats="sum(parts * led)")
    tiles = (
        blocking_keys.join(grids.rows, "key")
        .withColumn("side", F.expr("pmod(hash(part), IF(lead, led, slices))"))
        .withColumn(
            "x", F.expr("explode(sequence(0, IF(side < led, slices, led) - 1))")
        )
        .withColumns({"low": F.least("side", "x"), "high": F.greatest("side", "x")})
        .select("key", "low", "high", "side", "lead", "part")
        .join(save(_compute_bounding_balls(members)).rows.hint("merge"), "part")
    )
    sharded = in_shards(
        tiles, shard_count(grids, "seats", ASSIGNMENTS_PER_SHARD), "key", "low", "high"
    )
    return map_groups(sharded, matcher.close_parts, "guest long, host long").distinct()


def _assign_to_components(pairs: DataFrame, members: DataFrame) -> DataFrame:
    columns = ("host", "part", "node", "size")
    guest_nodes = members.join(pairs.withColumnRenamed("guest", "part"), "part")
    host_nodes = members.withColumn("host", F.col("part")).join(
        pairs, "host", "left_semi"
    )
    return guest_nodes.select(*columns).unionAll(host_nodes.select(*columns))


def _find_node_components(
    nodes: DataFrame, texts: DataFrame, matcher: _SimilarityMatcher
) -> DataFrame:
    """Return (node, part), the connected component of each node that shares a probe key."""
    leader_edges = save(_build_leader_edges(nodes, matcher)).rows
    candidate_ids = leader_edges.selectExpr(
        "explode(array(node, host)) AS node"
    ).distinct()
    candidates = _with_texts(nodes.join(candidate_ids, "node"), texts)
    with_parity = with_text_columns(
        candidates, matcher.outline, "n_shingles long, parity binary"
    )
    candidates = save(with_parity).rows

    assignments = _assign_to_leaders(
        leader_edges, candidates, matcher.scheme.max_distance
    )
    singletons = candidates.drop("text").withColumn("part", F.col("node"))
    edges = _verify_links(assignments, candidates, matcher)
    members = save(_merge_components(singletons, edges)).rows

    pairs = save(
        _find_candidate_component_pairs(
            _build_blocking_keys(members, candidates, matcher), members, matcher
        )
    )
    assignments = _assign_to_components(pairs.rows, members)
    edges = _verify_links(
        _prune_assignments(assignments, candidates, matcher), candidates, matcher
    )
    return _merge_components(members.select("node", "part"), edges)


def _build_duplicate_groups(
    documents: DataFrame, matcher: _SimilarityMatcher
) -> DataFrame:
    if matcher.scheme.miss_probability(matcher.percent / 100) > MAX_MISS_PROBABILITY:
        raise ValueError(
            f"{matcher.scheme} allows too few errors for {matcher.percent}%"
        )
    texts = select_id_and_text(documents).withColumn("text_hash", F.xxhash64("text"))
    with scratch_scope() as scope:
        schema = "n_shingles long, fingerprint binary, signature binary"
        sketches = save(
            with_text_columns(texts, matcher.sketch, schema).drop("text")
        ).rows
        nodes = save(_deduplicate_shingle_sets(sketches)).rows
        components = _find_node_components(nodes, texts, matcher)
        sets = nodes.join(components, "node", "left").withColumn(
            "part", F.coalesce("part", "node")
        )
        sets = save(sets.select("fingerprint", "doc_id", "text_hash", "part")).rows
        representatives = sets.groupBy("part").agg(
            F.expr(f"min(struct({ROW_ORDER})) AS least")
        )
        group_lookup = sets.select("fingerprint", "part").join(
            splittable(representatives, "part"), "part"
        )
        groups = sketches.join(group_lookup, "fingerprint", "left").selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(least.doc_id, doc_id) AS component_id",
            "coalesce(least.text_hash, text_hash) AS kept_hash",
        )
        return scope.keep(save(groups)).withColumn(
            "kept", F.expr("doc_id <=> component_id")
        )


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    scheme: HammingScheme = DEFAULT_SCHEME,
) -> DataFrame:
    """Group near-duplicates, returning (doc_id, n_shingles, component_id, kept) for every row.

    Words are delimited by ASCII whitespace, with A-Z lowercased. A document's shingle set is its
    distinct n-grams of ``shingle_words`` words, or its whole word sequence if it is shorter. Two
    sets match if their Jaccard similarity is at least ``min_percent`` percent. ``component_id`` is
    the smallest id in the connected component, and ``kept`` flags the rows with that id. The
    default scheme's false negative rate is 1 in 70,000 at exactly 80%, and far lower above that.

    Null or blank text has an empty set and no matches. Duplicate rows and rows that share an id are
    each matched on their own text. Null ids sort last.
    """
    return _build_duplicate_groups(
        documents, _SimilarityMatcher(shingle_words, min_percent, scheme)
    ).drop("kept_hash")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    scheme: HammingScheme = DEFAULT_SCHEME,
) -> DataFrame:
    """Keep one row per ``group_near_duplicates`` group, preserving all columns.

    The row with the smallest id is kept. If several rows have that id, or all ids are null, the
    text hash breaks the tie. Rows with the same id and text are deduplicated.
    """
    representatives = _build_duplicate_groups(
        documents, _SimilarityMatcher(shingle_words, min_percent, scheme)
    ).filter("kept")
    join_key = "struct(doc_id, text_hash) AS key"
    df = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_column()).alias("text_hash"),
        F.struct("*").alias("document"),
    )
    deduplicated = df.selectExpr(join_key, "document").dropDuplicates(["key"])
    representatives = (
        representatives.withColumnRenamed("kept_hash", "text_hash")
        .selectExpr(join_key)
        .distinct()
    )
    return deduplicated.join(representatives, "key", "left_semi").select("document.*")
