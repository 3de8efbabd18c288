"""Recommend libraries based on what distributions with similar dependencies use."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotlens.learning.models import report_metrics
from depotlens.operators.pairs import (
    deduplicate_sets,
    count_frequent_pairs,
    fingerprint_sets,
)
from depotlens.operators.sequences import with_window_columns, ordinal
from depotlens.operators.skew import grid_join, splittable
from depotlens.plans.archive import Archive, Data
from depotlens.runtime.parallel import run_concurrently_ordered
from depotlens.runtime.scratch import Stored, materialize, output_folder, store

MAX_RECOMMENDATIONS = 10
MIN_EDGES_FOR_HOLDOUT = 3
# An association rule A -> B needs minimum support and a co-occurrence count above the expected
# count plus one standard error. Its smoothed strength is that excess / (users of A + PRIOR_USERS).
MIN_RULE_SUPPORT = 2
MIN_RULE_STRENGTH = 0.01
PRIOR_USERS = 5
# Candidate weights for the rule score relative to popularity, tuned on the training edges.
RULE_WEIGHTS = (0.25, 0.5, 1.0, 2.0)
# Scores are fixed-point integers so that their sum does not depend on row order.
VOTE_SCALE = 1e9


@dataclass(frozen=True)
class _HoldoutSplit:
    """(src, dst, dependency) edges, with one held out per distribution that has enough edges."""

    edges: DataFrame
    degrees: Stored

    @classmethod
    def hiding(cls, edges_df: DataFrame, selector_expr: str) -> _HoldoutSplit:
        degrees = store(
            edges_df.groupBy("src").agg(F.expr("count(*) AS degree")),
            users="greatest(count(*), 1)",
            most="coalesce(max(degree), 0)",
        )
        order_by = ["dependency", "dst"]
        numbered_df = with_window_columns(
            edges_df, ["src"], order_by, largest_group=degrees["most"], place=ordinal()
        )
        holdout_expr = f"degree >= {MIN_EDGES_FOR_HOLDOUT} AND place - 1 = pmod({selector_expr}, degree)"
        flagged_df = numbered_df.join(degrees.rows, "src").withColumn(
            "hidden", F.expr(holdout_expr)
        )
        return cls(materialize(flagged_df), degrees)

    @property
    def known(self) -> DataFrame:
        return self.edges.filter("NOT hidden")

    def rule_votes(self) -> tuple[DataFrame, DataFrame]:
        """Score candidates using association rules from each distribution and its dependencies.

        Libraries with identical user sets are grouped into a ``kit``. They contribute and receive
        equal scores, so rules are mined between groups. This avoids a quadratic number of pairs
        when two distributions share a long dependency list. Returns (dst, kit) for libraries that
        meet minimum support, and (src, kit, by_rules) with the per-library score of each group
        that the distribution does not already use.
        """
        usage_exprs = ("explode(array(src, dst)) AS id", "src AS item")
        usage_df = materialize(self.known.selectExpr(*usage_exprs).distinct())
        libraries_df = materialize(
            fingerprint_sets(usage_df).filter(f"size >= {MIN_RULE_SUPPORT}")
        )
        groups_df = materialize(
            deduplicate_sets(libraries_df).selectExpr("content", "id AS kit", "copies")
        )
        group_usage_df = materialize(
            usage_df.toDF("kit", "src").join(groups_df.drop("content"), "kit")
        )

        excess_expr = f"together - sets_a / {self.degrees['users']} * sets_b - sqrt(together) AS excess"
        bidirectional_expr = "stack(2, item_a, item_b, sets_a, item_b, item_a, sets_b) AS (kit, next, users)"
        rules_df = (
            count_frequent_pairs(
                group_usage_df.selectExpr("src AS id", "kit AS item"), MIN_RULE_SUPPORT
            )
            .selectExpr(excess_expr, bidirectional_expr)
            .selectExpr("kit", "next", f"excess / (users + {PRIOR_USERS}) AS strength")
            .filter(F.col("strength") >= MIN_RULE_STRENGTH)
        )
        scores_df = (
            grid_join(group_usage_df, materialize(rules_df), "kit")
            .groupBy("src", F.col("next").alias("kit"))
            .agg(F.expr(f"sum(copies * bigint(strength * {VOTE_SCALE})) AS by_rules"))
            .join(group_usage_df, ["src", "kit"], "left_anti")
        )
        return libraries_df.join(groups_df, "content").selectExpr(
            "id AS dst", "kit"
        ), materialize(scores_df)

    def popular_candidates(self, vertices_df: DataFrame) -> DataFrame:
        """Return enough popular libraries to fill each top-k after excluding existing dependencies.

        A less popular library with no rule score cannot outrank any of these.
        """
        usage_counts_df = self.known.groupBy(F.expr("dst AS id")).count()
        popularity_df = vertices_df.join(usage_counts_df, "id", "left").selectExpr(
            "id AS dst", "distribution", "-coalesce(count, 0) AS unpopularity"
        )
        ranked_df = with_window_columns(
            popularity_df, [], ["unpopularity", "distribution", "dst"], rank=ordinal()
        )
        base_count = MAX_RECOMMENDATIONS + 1
        ranked_df = materialize(
            ranked_df.filter(F.col("rank") <= self.degrees["most"] + base_count)
        )
        base_df = self.degrees.rows.selectExpr(
            "src", f"explode(sequence(1L, {base_count})) AS rank"
        )
        base_df = base_df.join(
            F.broadcast(ranked_df.filter(f"rank <= {base_count}")), "rank"
        )
        extra_df = self.edges.selectExpr("src", f"place + {base_count} AS rank").join(
            ranked_df, "rank"
        )
        score_expr = f"bigint(-unpopularity / {self.degrees['users']} * {VOTE_SCALE}) AS by_popularity"
        return base_df.union(extra_df).selectExpr("src", "dst", "rank", score_expr)

    def candidates(self, vertices_df: DataFrame) -> DataFrame:
        """Return (src, dst, by_rules, by_popularity, rank) candidates, excluding training edges.

        Ties are broken by lowest id, so only a group's popular libraries and its first k by id can
        reach the top k.
        """
        (groups_df, scores_df), popular_df = run_concurrently_ordered(
            vertices_df.sparkSession,
            self.rule_votes,
            lambda: self.popular_candidates(vertices_df),
        )
        row_number = F.expr("row_number() OVER (PARTITION BY kit ORDER BY dst)")
        top_per_group_df = (
            groups_df.withColumn("place", row_number)
            .filter(f"place <= {MAX_RECOMMENDATIONS}")
            .drop("place")
        )
        popular_df = popular_df.join(groups_df, "dst", "left").join(
            scores_df, ["src", "kit"], "left"
        )
        score_aggs = (
            F.expr(f"nvl(max({c}), 0) AS {c}") for c in ("by_rules", "by_popularity")
        )
        return materialize(
            scores_df.join(splittable(top_per_group_df, "kit"), "kit")
            .unionByName(popular_df, allowMissingColumns=True)
            .groupBy("src", "dst")
            .agg(*score_aggs, F.expr("min(rank) AS rank"))
            .filter("src <> dst")
            .join(self.known, ["src", "dst"], "left_anti")
        )

    def shares_found(self, recommendations: Mapping[str, DataFrame]) -> DataFrame:
        """Return one row with the holdout size (``hidden_edges``) and each list's hit rate."""
        holdout_df = self.edges.filter("hidden")
        for name, df in recommendations.items():
            flagged_df = df.selectExpr("src", "dst", f"true AS {name}")
            holdout_df = holdout_df.join(flagged_df, ["src", "dst"], "left")
        hit_rate_exprs = (
            f"try_divide(count({name}), count(*)) AS {name}" for name in recommendations
        )
        return holdout_df.selectExpr("count(*) AS hidden_edges", *hit_rate_exprs)


def _select_top_k(candidates_df: DataFrame, order_by: str) -> DataFrame:
    position_expr = (
        f"row_number() OVER (PARTITION BY src ORDER BY {order_by}) AS position"
    )
    return candidates_df.selectExpr("*", position_expr).filter(
        f"position <= {MAX_RECOMMENDATIONS}"
    )


def _rank_recommendations(candidates_df: DataFrame, rule_weight: float) -> DataFrame:
    return _select_top_k(
        candidates_df,
        f"{rule_weight} * by_rules + by_popularity DESC, rank NULLS LAST, dst",
    )


def _tune_rule_weight(train_df: DataFrame, vertices_df: DataFrame) -> float:
    """Return the rule weight with the best hit rate on a validation split of the training edges."""
    validation_split = _HoldoutSplit.hiding(
        train_df.select("src", "dst", "dependency"), "xxhash64(src)"
    )
    candidates_df = validation_split.candidates(vertices_df)
    recommendations = {
        f"list_{n}": _rank_recommendations(candidates_df, weight)
        for n, weight in enumerate(RULE_WEIGHTS)
    }
    hit_rates = [
        rate or 0 for rate in validation_split.shares_found(recommendations).first()[1:]
    ]
    return RULE_WEIGHTS[hit_rates.index(max(hit_rates))]


def recommend_dependencies(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Recommend the top ten libraries for each distribution with at least one dependency.

    One edge per eligible distribution is held out from training. The hit rate on those edges is
    reported alongside a popularity baseline.
    """
    archive = Archive.open(spark, data)
    output = output_folder(spark, output, "recommendations")
    vertices_df = archive.vertices
    edges_df = materialize(archive.links.select("src", "dst", "dependency").distinct())
    split = _HoldoutSplit.hiding(edges_df, "src")
    candidates_df, rule_weight = run_concurrently_ordered(
        spark,
        lambda: split.candidates(vertices_df),
        lambda: _tune_rule_weight(split.known, vertices_df),
    )
    top_k_df = materialize(_rank_recommendations(candidates_df, rule_weight))
    baseline_df = _select_top_k(candidates_df.filter("rank IS NOT NULL"), "rank")
    recommendations = {
        "share_found": top_k_df,
        "share_found_by_popularity": baseline_df,
    }
    report_metrics("recommendations", split.shares_found(recommendations), output)
    result_df = top_k_df.selectExpr("src", "bigint(position) AS position", "dst")
    return archive.with_names(result_df, src="distribution", dst="suggestion")
