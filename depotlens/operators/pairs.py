"""Self-joins on shared keys, and co-occurrence counts for items in sets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotlens.operators.ranking import assign_top_k_bits
from depotlens.runtime.scratch import Stored, materialize, store

BLOCK_ROWS = 1000
PAIRS_PER_TASK = 10_000_000


def add_column_suffix(
    df: DataFrame, suffix: str, exclude: Sequence[str] = ()
) -> DataFrame:
    """Rename every column not in ``exclude`` to ``<name>_<suffix>``, for one side of a self-join."""
    return df.toDF(
        *(name if name in exclude else f"{name}_{suffix}" for name in df.columns)
    )


def compute_group_sizes(df: DataFrame, keys: Sequence[str]) -> Stored:
    """Return the ``_size`` of each multi-row group, with the metrics ``largest`` and ``pairs``."""
    group_sizes = df.groupBy(*keys).agg(F.expr("count(*) AS _size")).filter("_size > 1")
    pair_count_expr = "coalesce(sum(_size / 2 * (_size - 1)), 0)"
    return store(group_sizes, largest="coalesce(max(_size), 0)", pairs=pair_count_expr)


def find_matching_pairs(
    df: DataFrame,
    keys: Sequence[str],
    condition: str,
    group_sizes: Stored | None = None,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Self-join ``df`` on ``keys`` and filter by ``condition`` on columns ``*_a`` and ``*_b``.

    Keys should be selective enough that most joined pairs pass the filter. A key with more than
    ``block_rows`` rows is split into blocks, and each pair of blocks is joined separately.
    ``df`` is read several times, so it should be materialized or cheap to recompute. Pass the
    result of ``compute_group_sizes`` as ``group_sizes`` if it is already available.
    """
    keys = list(keys)
    group_sizes = group_sizes or compute_group_sizes(df, keys)
    if group_sizes["largest"] <= block_rows and group_sizes["pairs"] <= PAIRS_PER_TASK:
        return (
            add_column_suffix(df, "a", keys)
            .join(add_column_suffix(df, "b", keys), keys)
            .filter(condition)
        )

    join_keys = [*keys, "_block_a", "_block_b"]
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, int(group_sizes["pairs"] / PAIRS_PER_TASK))
    block_counts = group_sizes.rows.selectExpr(
        *keys, f"int(ceil(_size / {block_rows})) AS _blocks"
    )
    with_block_counts = df.join(
        block_counts.filter("_blocks > 1"), keys, "left"
    ).fillna(1, ["_blocks"])

    def salt_join_side(suffix: str, other_suffix: str) -> DataFrame:
        salted = with_block_counts.select(
            *df.columns,
            F.pmod(F.hash(*df.columns), "_blocks").alias(f"_block_{suffix}"),
            F.expr("explode(sequence(0, _blocks - 1))").alias(f"_block_{other_suffix}"),
        )
        # Set the partition count explicitly, since input size is a poor predictor of pair count.
        return add_column_suffix(salted, suffix, join_keys).repartition(
            num_partitions, *join_keys
        )

    return (
        salt_join_side("a", "b")
        .join(salt_join_side("b", "a"), join_keys)
        .filter(condition)
        .drop("_block_a", "_block_b")
    )


def fingerprint_sets(members: DataFrame) -> DataFrame:
    """Return (id, size, content) for distinct (id, item) rows; ``content`` is a 128-bit hash."""
    fingerprint_expr = (
        "bit_xor(xxhash64(1, item)) || ':' || bit_xor(xxhash64(2, item)) AS content"
    )
    return members.groupBy("id").agg(
        F.expr("count(*) AS size"), F.expr(fingerprint_expr)
    )


def deduplicate_sets(fingerprints: DataFrame) -> DataFrame:
    """Deduplicate identical sets, keeping the smallest ``id`` and the number of ``copies``."""
    grouped = fingerprints.groupBy("content", "size")
    return grouped.agg(F.expr("min(id) AS id"), F.expr("count(*) AS copies"))


def count_frequent_pairs(members: DataFrame, min_support: int) -> DataFrame:
    """Return exact counts of the item pairs that co-occur in at least ``min_support`` sets.

    ``members`` has distinct (id, item) rows and is read several times. The result has
    ``item_a < item_b``, the pair count ``together``, and the item counts ``sets_a`` and ``sets_b``.

    Infrequent items cannot be in a frequent pair and are pruned first, and identical sets are
    deduplicated. The ``min_support - 1`` largest sets cannot make a pair frequent on their own, so
    their pairs are never enumerated. Instead, each item has a membership bitmask for those sets,
    and the number of bits two items share is added to their count.
    """
    unique_sets = materialize(
        deduplicate_sets(fingerprint_sets(members)).drop("content")
    )
    largest_sets = assign_top_k_bits(
        unique_sets.filter("copies = 1"), "size", min_support - 1
    ).toDF("id", "bit")
    frequent_items = materialize(
        members.join(largest_sets, "id", "left")
        .groupBy("item")
        .agg(
            F.expr("count(*) AS sets"),
            F.expr("coalesce(bit_or(bit), 0) AS long_sets"),
        )
        .filter(f"sets >= {min_support}")
        .withColumn("code", F.monotonically_increasing_id())
    )
    remaining_members = members.join(
        unique_sets.join(largest_sets, "id", "left_anti"), "id"
    ).join(frequent_items, "item")
    remaining_members = materialize(remaining_members.select("id", "copies", "code"))
    return (
        find_matching_pairs(remaining_members, ["id", "copies"], "code_a < code_b")
        .groupBy("code_a", "code_b")
        .agg(F.expr("sum(copies) AS count"))
        .join(add_column_suffix(frequent_items, "a"), "code_a")
        .join(add_column_suffix(frequent_items, "b"), "code_b")
        .selectExpr(
            "least(item_a, item_b) AS item_a",
            "greatest(item_a, item_b) AS item_b",
            "count + bit_count(long_sets_a & long_sets_b) AS together",
            "IF(item_a < item_b, sets_a, sets_b) AS sets_a",
            "IF(item_a < item_b, sets_b, sets_a) AS sets_b",
        )
        .filter(f"together >= {min_support}")
    )
