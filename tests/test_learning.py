"""Models outperform their baselines on held-out data without target leakage."""

import math
from collections import Counter, defaultdict
from itertools import permutations
from statistics import mean

import pytest
from pyspark.sql import functions as F

from depotlens.learning import recommendations
from depotlens.learning.failures import predict_failing_release
from depotlens.learning.rating import predict_rating
from depotlens.learning.recommendations import recommend_dependencies
from depotlens.learning.severity import SEVERITIES, predict_ticket_severity
from depotlens.plans.archive import Archive
from depotlens.sinks.snapshot import read_snapshot
from tests.support import IntermediateRowCounter, get_reference_rows, create_df

START_OF_2023 = 1672531200


@pytest.fixture(scope="module")
def folder(data_dir):
    return data_dir / "sf0.01"


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return tmp_path_factory.mktemp("models")


@pytest.fixture(scope="module")
def results(spark, background, data_dir, folder, output):
    """Run each model, plus rating and failure runs with altered labels to detect target leakage."""
    archive = Archive.open(spark, folder)
    held_out = [
        row[1] for row in get_reference_rows(folder, "indexed") if row[0] % 5 == 0
    ]
    versions_by_time = sorted(
        get_reference_rows(folder, "well_tested_versions"), key=lambda row: row[2]
    )
    latest_versions = {
        name: f"{name} {version}"
        for name, version, time, *_ in versions_by_time
        if time >= START_OF_2023
    }
    is_latest = F.expr(f"dist || ' ' || version IN {tuple(latest_versions.values())}")
    altered_ratings_archive = archive.replace(
        src_ratings=archive["src_ratings"].withColumn(
            "rating", F.expr(f"IF(distribution IN {tuple(held_out)}, '1.0', rating)")
        ),
    )
    swapped_results_archive = archive.replace(
        src_testers=archive["src_testers"].withColumns(
            {
                "pass": F.when(is_latest, F.col("fail")).otherwise(F.col("pass")),
                "fail": F.when(is_latest, F.col("pass")).otherwise(F.col("fail")),
            }
        )
    )
    # Add skew: a third of all requirements target the main hub; another third come from one release.
    large_archive = Archive.open(spark, data_dir / "sf0.1")
    requirements_df = large_archive["src_meta_dependency"]
    bucket = F.expr("pmod(hash(release, module), 3)")
    hot_module = requirements_df.agg(F.mode("module")).first()[0]
    hot_release = min(large_archive.indexed.collect()).release
    skewed_archive = large_archive.replace(
        src_meta_dependency=requirements_df.withColumns(
            {
                "module": F.when(bucket == 0, hot_module).otherwise(F.col("module")),
                "release": F.when(bucket == 1, hot_release).otherwise(F.col("release")),
            }
        )
    )
    runs = {
        "recommendations": (recommend_dependencies, archive),
        "skewed recommendations": (recommend_dependencies, skewed_archive),
        "failures": (predict_failing_release, archive),
        "falsified failures": (predict_failing_release, swapped_results_archive),
        "ratings": (predict_rating, archive),
        "falsified ratings": (predict_rating, altered_ratings_archive),
        "severities": (predict_ticket_severity, archive),
    }

    def run_job(run_name):
        job, data = runs[run_name]
        return job(spark, data, str(output / run_name)).collect()

    futures = {run_name: background(run_job, run_name) for run_name in runs}
    return lambda run_name: futures[run_name].result()


def read_quality_report(spark, output, run_name):
    return read_snapshot(spark, output / run_name / "quality")["quality"].first()


def test_severity_model_beats_majority_class_baseline(results, folder):
    tickets = get_reference_rows(folder, "timed_tickets")
    training_labels = {
        row[0]: row[4].lower()
        for row in tickets
        if (row[4] or "").lower() in SEVERITIES and row[7] and row[7].year < 2023
    }
    majority_class = Counter(training_labels.values()).most_common(1)[0][0]
    predictions = results("severities")
    assert sorted(row.id for row in predictions) == sorted(
        {row[0] for row in tickets} - set(training_labels)
    )
    assert {row.predicted for row in predictions} == set(SEVERITIES)
    labelled = [row for row in predictions if row.label]
    baseline_accuracy = mean(row.label == majority_class for row in labelled)
    assert (
        mean(row.label == row.predicted for row in labelled) >= baseline_accuracy + 0.15
    )


def test_predicts_default_severity_without_training_data(spark, small):
    assert {
        row.predicted for row in predict_ticket_severity(spark, small).collect()
    } == {"normal"}


def test_failing_versions_get_higher_risk_scores(spark, results, folder, output):
    predictions = results("failures")
    expected = {
        (name, version, 10 * fail >= reports)
        for name, version, time, fail, reports in get_reference_rows(
            folder, "well_tested_versions"
        )
        if time >= START_OF_2023
    }
    assert sorted(row[:3] for row in predictions) == sorted(expected)
    assert all(0 <= row.risk <= 1 for row in predictions)
    positives, negatives = (
        [row.risk for row in predictions if row.failing == label]
        for label in (True, False)
    )
    auc = (
        sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
        / len(positives)
        / len(negatives)
    )
    assert auc >= 0.68
    assert read_quality_report(
        spark, output, "failures"
    ).area_under_roc == pytest.approx(auc, abs=0.001)


def test_risk_score_is_independent_of_own_test_results(results):
    original, altered = (
        sorted(results(run_name)) for run_name in ("failures", "falsified failures")
    )
    assert [row.failing for row in original] != [row.failing for row in altered]
    assert [row.risk for row in original] == [row.risk for row in altered]


def test_rating_model_beats_training_mean_baseline(results, folder):
    predictions = results("ratings")
    assert len(predictions) == len(get_reference_rows(folder, "indexed"))
    assert all(1 <= row.predicted <= 5 for row in predictions)
    training_mean = mean(
        row.actual for row in predictions if row.actual is not None and not row.held_out
    )
    held_out = [row for row in predictions if row.held_out]
    rmse = math.sqrt(mean((row.actual - row.predicted) ** 2 for row in held_out))
    assert rmse <= 0.95 * math.sqrt(
        mean((row.actual - training_mean) ** 2 for row in held_out)
    )


def test_held_out_ratings_do_not_affect_predictions(results):
    original, altered = (
        sorted(results(run_name)) for run_name in ("ratings", "falsified ratings")
    )
    assert [row.actual for row in original] != [row.actual for row in altered]
    assert [row.predicted for row in original] == [row.predicted for row in altered]


def test_recommendation_hit_rate_beats_popularity_baseline(
    spark, results, folder, output
):
    ids = {name: dist_id for dist_id, name, *_ in get_reference_rows(folder, "indexed")}
    known_deps = defaultdict(list)
    for src, dst, *_ in sorted(get_reference_rows(folder, "graph_edges")):
        known_deps[src].append(dst)
    held_out = {
        src: deps.pop(ids[src] % len(deps))
        for src, deps in known_deps.items()
        if len(deps) >= 3
    }
    dependent_counts = Counter(dst for deps in known_deps.values() for dst in deps)
    popularity_ranking = sorted(ids, key=lambda name: (-dependent_counts[name], name))

    suggested = defaultdict(dict)
    for src, position, suggestion in results("recommendations"):
        suggested[src][suggestion] = position
    assert suggested.keys() == known_deps.keys()
    for src, positions in suggested.items():
        assert sorted(positions.values()) == list(range(1, 11))
        assert positions.keys() <= ids.keys() - {src, *known_deps[src]}

    def recommend_by_popularity(src):
        return [
            name
            for name in popularity_ranking
            if name != src and name not in known_deps[src]
        ][:10]

    hit_rate = mean(dst in suggested[src] for src, dst in held_out.items())
    baseline_hit_rate = mean(
        dst in recommend_by_popularity(src) for src, dst in held_out.items()
    )
    assert hit_rate > baseline_hit_rate
    quality = read_quality_report(spark, output, "recommendations")
    assert quality == pytest.approx((len(held_out), hit_rate, baseline_hit_rate))


def test_recommendations_beat_popularity_on_hot_keys(spark, results, output):
    results("skewed recommendations")
    held_out_count, hit_rate, baseline_hit_rate = read_quality_report(
        spark, output, "skewed recommendations"
    )
    assert held_out_count >= 500 and hit_rate > baseline_hit_rate


@pytest.mark.parametrize("length", [120, 320])
def test_long_dependency_lists_are_scored_with_all_association_rules(spark, length):
    deps_by_src = {
        1: range(1000, 1000 + length),
        2: range(1001, 1001 + length),
        3: [1010],
    }
    deps_by_src |= {src: [999] for src in range(4, 101)}
    rows = [(src, dst, str(dst)) for src, deps in deps_by_src.items() for dst in deps]
    edges_df = create_df(spark, rows, "src bigint, dst bigint, dependency string")
    split = recommendations._HoldoutSplit.hiding(edges_df, "src")

    itemsets = defaultdict(set)
    users_by_item = defaultdict(set)
    for edge in split.known.collect():
        for item in (edge.src, edge.dst):
            itemsets[edge.src].add(item)
            users_by_item[item].add(edge.src)
    cooccurrences = Counter(
        pair for items in itemsets.values() for pair in permutations(items, 2)
    )
    expected = Counter()
    for (a, b), count in cooccurrences.items():
        excess = (
            count
            - len(users_by_item[a]) / len(itemsets) * len(users_by_item[b])
            - math.sqrt(count)
        )
        strength = excess / (len(users_by_item[a]) + recommendations.PRIOR_USERS)
        if strength >= recommendations.MIN_RULE_STRENGTH:
            for src in users_by_item[a]:
                expected[src, b] += int(strength * recommendations.VOTE_SCALE)
    # Exclude items already in a distribution's itemset, since they can never be recommended.
    expected = {
        (src, dst): score
        for (src, dst), score in expected.items()
        if dst not in itemsets[src]
    }

    itemset_ids_df, rule_scores = split.rule_votes()
    rule_scores = (
        rule_scores.join(itemset_ids_df, "kit")
        .select("src", "dst", "by_rules")
        .collect()
    )
    assert sum(src == 3 for src, _, _ in rule_scores) >= length - 5
    assert {(src, dst): score for src, dst, score in rule_scores} == expected

    vertices_df = spark.range(1400).selectExpr(
        "id", "string(9999 - id) AS distribution"
    )
    candidates = split.candidates(vertices_df).filter("src = 3").collect()
    assert all(row.by_rules == expected.get((3, row.dst), 0) for row in candidates)
    top_scored = sorted(
        (-score, dst) for (src, dst), score in expected.items() if src == 3
    )[:10]
    assert {dst for _, dst in top_scored} < {row.dst for row in candidates}


def test_long_shared_dependency_list_is_not_exploded_into_pairs(spark, monkeypatch):
    rows = [(src, dst, str(dst)) for src in (1, 2) for dst in range(1000, 3000)]
    rows += [(src, 999, "999") for src in range(3, 100)]
    edges_df = create_df(spark, rows, "src bigint, dst bigint, dependency string")
    split = recommendations._HoldoutSplit.hiding(edges_df, "src")
    assert IntermediateRowCounter(monkeypatch).largest_during(split.rule_votes)[
        1
    ] <= 2 * len(rows)
