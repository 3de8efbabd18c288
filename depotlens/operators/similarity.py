"""Exact similarity joins: Jaccard similarity for sets and edit distance 1 for names."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotlens.operators.pairs import (
    deduplicate_sets,
    compute_group_sizes,
    find_matching_pairs,
    fingerprint_sets,
    add_column_suffix,
)
from depotlens.operators.sequences import with_window_columns, ordinal
from depotlens.operators.skew import splittable
from depotlens.runtime.parallel import run_concurrently_ordered
from depotlens.runtime.scratch import Stored, materialize, store

# A signature shared by more than HOT_SIGNATURE_THRESHOLD sets is extended, provided that this
# reduces the estimated work to at most MAX_WORK_RATIO of its previous value.
HOT_SIGNATURE_THRESHOLD = 32
MAX_WORK_RATIO = 0.8


def find_similar_sets(
    set_items: DataFrame, threshold: Fraction, min_size: int = 1
) -> DataFrame:
    """Return all pairs of sets with a Jaccard similarity of at least ``threshold``.

    ``set_items`` must have distinct (id, item) rows and is read several times. The result has
    ``id_a < id_b``, ``shared`` and ``similarity``. Identical sets are deduplicated by a 128-bit
    fingerprint before comparison, so a large group of duplicates only costs its output rows.
    """
    eligible_sets = fingerprint_sets(set_items).filter(F.col("size") >= min_size)
    stored_sets = store(eligible_sets, largest="coalesce(max(size), 0)")
    sets = stored_sets.rows

    def find_exact_duplicates() -> DataFrame:
        return find_matching_pairs(sets, ["content"], "id_a < id_b").selectExpr(
            "id_a", "id_b", "size_a AS shared", "1D AS similarity"
        )

    def find_near_duplicates() -> DataFrame:
        deduped = materialize(deduplicate_sets(sets).drop("copies"))
        ranked = _rank_items(
            set_items.join(deduped.drop("content"), "id"), stored_sets["largest"]
        )
        similar_pairs = _find_similar_distinct_sets(ranked, threshold)
        groups = sets.join(deduped.selectExpr("content", "id AS original"), "content")
        groups = groups.selectExpr("original AS id", "id AS copy")
        return (
            similar_pairs.join(add_column_suffix(groups, "a"), "id_a")
            .join(add_column_suffix(groups, "b"), "id_b")
            .selectExpr(
                "least(copy_a, copy_b) AS id_a",
                "greatest(copy_a, copy_b) AS id_b",
                "shared",
                "similarity",
            )
        )

    exact_pairs, near_pairs = run_concurrently_ordered(
        set_items.sparkSession, find_exact_duplicates, find_near_duplicates
    )
    return exact_pairs.unionByName(near_pairs)


def _rank_items(set_items: DataFrame, max_set_size: int) -> DataFrame:
    """Keep items found in multiple sets and rank them per set as ``rest``, most frequent first."""
    rarities = (
        set_items.groupBy("item")
        .agg(F.expr("-count(*) AS rarity"))
        .filter("rarity < -1")
    )
    shared_items = set_items.join(materialize(rarities), "item")
    ranked = with_window_columns(
        shared_items,
        ["id"],
        ["rarity", "item"],
        largest_group=max_set_size,
        rest=ordinal(),
    )
    return materialize(ranked.drop("rarity"))


def _build_signatures(
    ranked: DataFrame, threshold: Fraction
) -> tuple[DataFrame, Stored]:
    """Return blocking signatures and their group sizes. Any two similar sets share a signature.

    With each set's items ordered rarest first, the first item that two similar sets share must
    appear early in both (prefix filtering: Xiao, Wang, Lin and Yu, WWW 2008). The same holds for
    each subsequent item. Hot signatures are therefore extended with each item that could be
    shared next, as long as the comparisons saved outweigh the signatures added.
    """

    def meets_min_overlap_sql(overlap: str) -> str:
        return f"({overlap}) * {threshold.denominator} >= {threshold.numerator} * size"

    columns = ["id", "size", "rest"]
    signatures = ranked.filter(meets_min_overlap_sql("rest"))
    signatures = signatures.selectExpr(
        *columns, "0 AS earlier", "xxhash64(item) AS signature"
    )
    sizes = compute_group_sizes(signatures, ["signature"])
    cost = sizes["pairs"]
    while sizes["largest"] > HOT_SIGNATURE_THRESHOLD:
        # Extending reads each set's items, which must be cheaper than comparing it with its group.
        is_hot_sql = (
            f"count(*) > greatest({HOT_SIGNATURE_THRESHOLD}, avg(size)) AS crowded"
        )
        hot_keys = (
            signatures.groupBy("signature").agg(F.expr(is_hot_sql)).filter("crowded")
        )
        flagged = signatures.join(
            splittable(hot_keys, "signature"), "signature", "left"
        ).fillna(False)
        extended = (
            flagged.filter("crowded")
            .withColumnRenamed("rest", "passed")
            .join(ranked.drop("size"), "id")
            .filter(f"rest < passed AND {meets_min_overlap_sql('earlier + 1 + rest')}")
            .selectExpr(*columns, "earlier + 1", "xxhash64(signature, item)")
        )
        # Retain hot signatures that already meet the minimum overlap: no other item may be shared.
        retained = flagged.filter(
            f"NOT crowded OR {meets_min_overlap_sql('earlier + 1')}"
        )
        retained = retained.withColumn("rest", F.expr("IF(crowded, 1, rest)"))
        refined = store(
            retained.select(signatures.columns).union(extended), count="count(*)"
        )
        new_sizes = compute_group_sizes(refined.rows, ["signature"])
        if new_sizes["pairs"] + refined["count"] > MAX_WORK_RATIO * cost:
            break
        signatures = refined.rows
        sizes = new_sizes
        cost = new_sizes["pairs"] + refined["count"]
    return signatures, sizes


def _find_similar_distinct_sets(ranked: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate candidate pairs by signature and verify them by counting their shared items."""

    def meets_threshold_sql(overlap: str) -> str:
        numerator = threshold.numerator
        denominator = threshold.denominator
        return f"({overlap}) * {numerator + denominator} >= {numerator} * (size_a + size_b)"

    signatures, sizes = _build_signatures(ranked, threshold)
    candidate_filter = (
        f"id_a < id_b AND {meets_threshold_sql('earlier_a + least(rest_a, rest_b)')}"
    )
    return (
        find_matching_pairs(signatures, ["signature"], candidate_filter, sizes)
        .select("id_a", "id_b", "size_a", "size_b")
        .distinct()
        .join(ranked.selectExpr("id AS id_a", "item"), "id_a")
        .join(ranked.selectExpr("id AS id_b", "item"), ["id_b", "item"], "left_semi")
        .groupBy("id_a", "id_b", "size_a", "size_b")
        .agg(F.expr("count(*) AS shared"))
        .filter(meets_threshold_sql("shared"))
        .selectExpr(
            "id_a",
            "id_b",
            "shared",
            "shared / (size_a + size_b - shared) AS similarity",
        )
    )


def find_single_edit_pairs(names: DataFrame) -> DataFrame:
    """Return (name_a, name_b) pairs that differ by one inserted, deleted or substituted code point.

    Each distinct ``name`` is hashed in full and once per single-character deletion. Two names
    match if they are equal after deleting the same position, or one is a deletion variant of the
    other. Candidate generation shuffles only hashes; every match is verified on the actual names.
    """
    names_with_ids = materialize(
        names.select("name")
        .distinct()
        .withColumn("id", F.monotonically_increasing_id())
    )
    deletion_sql = "left(name, gap - 1) || substring(name, gap + 1)"
    variants = names_with_ids.selectExpr(
        "*", "explode(sequence(0, length(name))) AS gap"
    ).selectExpr("id", "gap", f"xxhash64({deletion_sql}) AS variant")
    deletions = variants.filter("gap > 0")
    substitution_pairs = find_matching_pairs(
        deletions, ["variant", "gap"], "id_a < id_b"
    )
    name_hashes = names_with_ids.selectExpr("id AS id_a", "xxhash64(name) AS variant")
    insertion_pairs = name_hashes.join(
        deletions.selectExpr("id AS id_b", "variant"), "variant"
    )
    return (
        substitution_pairs.select("id_a", "id_b")
        .union(insertion_pairs.select("id_a", "id_b"))
        .distinct()
        .join(add_column_suffix(names_with_ids, "a"), "id_a")
        .join(add_column_suffix(names_with_ids, "b"), "id_b")
        .filter("levenshtein(name_a, name_b) = 1")
        .select("name_a", "name_b")
    )
