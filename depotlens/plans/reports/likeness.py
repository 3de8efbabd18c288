"""Co-occurrence and similarity reports for modules, distributions, names and tickets."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotlens.functions.text import ascii_lower, words
from depotlens.operators.pairs import (
    count_frequent_pairs,
    find_matching_pairs,
    add_column_suffix,
)
from depotlens.operators.similarity import find_single_edit_pairs, find_similar_sets
from depotlens.plans.archive import Archive, Data
from depotlens.runtime.scratch import materialize


def _module_sets(requirements: DataFrame) -> DataFrame:
    return materialize(
        requirements.selectExpr("id", "module AS item").dropna().distinct()
    )


def co_required_modules(
    spark: SparkSession, data: Data, min_together: int = 5
) -> DataFrame:
    """Find module pairs that distributions require together, with co-occurrence count and lift."""
    module_sets = _module_sets(Archive.open(spark, data).requirements)
    set_count = module_sets.select("id").distinct().count()
    return count_frequent_pairs(module_sets, min_together).selectExpr(
        "item_a AS module_a",
        "item_b AS module_b",
        "together",
        f"double(together) * {set_count} / (double(sets_a) * sets_b) AS lift",
    )


def similar_distributions(
    spark: SparkSession,
    data: Data,
    threshold: Fraction = Fraction(7, 10),
    min_modules: int = 4,
) -> DataFrame:
    """Find distributions with similar requirements: likely forks, templates or alternatives.

    Core modules are excluded because they do little to distinguish distributions.
    """
    archive = Archive.open(spark, data)
    module_sets = _module_sets(
        archive.requirements.join(archive["core_modules"], "module", "left_anti")
    )
    pairs = archive.with_names(
        find_similar_sets(module_sets, threshold, min_modules), id_a="a", id_b="b"
    )
    return pairs.selectExpr(
        "least(a, b) AS distribution_a",
        "greatest(a, b) AS distribution_b",
        "shared",
        "similarity",
    )


def duplicate_tickets(
    spark: SparkSession, data: Data, threshold: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Find near-duplicate tickets within each distribution by comparing subject tokens.

    Each token is tagged with its distribution, so tickets never match across distributions and
    token frequency is computed per distribution.
    """
    tickets = Archive.open(spark, data)["src_tickets"].filter(
        "distribution IS NOT NULL"
    )
    word = F.explode(F.array_distinct(words("subject"))).alias("word")
    tokens = tickets.select("*", word).selectExpr(
        "id", "word || ' ' || distribution AS item"
    )
    return (
        find_similar_sets(materialize(tokens), threshold)
        .join(tickets.selectExpr("id AS id_a", "distribution"), "id_a")
        .select("id_a", "id_b", "distribution", "similarity")
    )


def lookalike_names(spark: SparkSession, data: Data) -> DataFrame:
    """Find possible typosquats or collisions: names within edit distance 1, ignoring ASCII case."""
    dists = Archive.open(spark, data)["src_dists"]
    names = dists.select(
        "dist_id", "dist_name", "auth_id", ascii_lower("dist_name").alias("name")
    )
    same_name_pairs = find_matching_pairs(names, ["name"], "dist_id_a < dist_id_b")
    single_edit_pairs = (
        find_single_edit_pairs(names)
        .join(add_column_suffix(names, "a"), "name_a")
        .join(add_column_suffix(names, "b"), "name_b")
    )

    def format_pairs(pairs: DataFrame, distance: int) -> DataFrame:
        return pairs.selectExpr(
            "least(dist_name_a, dist_name_b) AS name_a",
            "greatest(dist_name_a, dist_name_b) AS name_b",
            f"{distance}L AS distance",
            "auth_id_a = auth_id_b AS same_author",
        )

    return format_pairs(same_name_pairs, 0).union(format_pairs(single_edit_pairs, 1))
