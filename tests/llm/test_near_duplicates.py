import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from depotlens.llm import near_duplicates
from depotlens.llm.batches import in_shards, save
from depotlens.llm.kernels.signatures import HammingScheme, ShingleSets, distances
from depotlens.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from depotlens.llm.queries import near_duplicate_groups
from tests.llm import corpora
from tests.llm.corpora import documents, apply_random_edits, generate_text
from tests.support import (
    IntermediateRowCounter,
    assert_matches_sql_definition,
    assert_rows_equal,
    create_df,
)


def brute_force_duplicate_groups(rows, width):
    doc_words = [
        corpora.tokenize_whitespace(corpora.lowercase_ascii(text)) for _, text in rows
    ]
    shingle_sets = [
        set(corpora.windows(words, min(width, len(words)))) for words in doc_words
    ]
    groups = [{i} for i in range(len(rows))]
    for (a, left), (b, right) in itertools.combinations(enumerate(shingle_sets), 2):
        overlap = (
            len(left & right) if 4 * len(left) <= 5 * len(right) <= 7 * len(left) else 0
        )
        if overlap and 100 * overlap >= 80 * (len(left) + len(right) - overlap):
            for member in (merged := groups[a] | groups[b]):
                groups[member] = merged
    min_ids = [
        min({rows[n][0] for n in group} - {None}, default=None) for group in groups
    ]
    return [
        (n, len(shingles), min_id, n == min_id)
        for (n, _), shingles, min_id in zip(rows, shingle_sets, min_ids)
    ]


@pytest.mark.parametrize(
    "scheme", [HammingScheme(), HammingScheme(4, 5, 2), HammingScheme(9, 2, 0)]
)
def test_signatures_within_max_distance_always_share_a_probe(scheme):
    rng = np.random.default_rng(0)
    original = rng.integers(0, 255, (500, scheme.length), np.uint8)
    # Worst case: errors are spread evenly, so only one chunk is within the per-chunk error limit.
    order = rng.random((500, scheme.chunks, scheme.chunk_symbols)).argsort(axis=2)
    error_counts = np.full((500, scheme.chunks, 1), scheme.chunk_errors + 1)
    error_counts[np.arange(500), rng.integers(0, scheme.chunks, 500)] -= 1
    perturbed = original + (order < error_counts).reshape(500, -1)
    assert set(distances(original, perturbed)) == {scheme.max_distance}
    assert (scheme.probes(original) == scheme.probes(perturbed)).any(axis=1).all()


def test_signature_distances_are_binomial():
    texts = [
        " ".join(f"{n}-{w}" for w in range(s, s + 90))
        for n in range(1500)
        for s in (0, 10)
    ]
    signatures = HammingScheme().signatures(ShingleSets.of(pa.array(texts), 1))
    pair_distances = distances(signatures[::2], signatures[1::2])
    assert pair_distances.mean() == pytest.approx(192 * 0.2, rel=0.02)
    assert pair_distances.var() == pytest.approx(192 * 0.2 * 0.8, rel=0.12)
    assert HammingScheme().miss_probability(0.8) < 1 / 70_000


@pytest.mark.parametrize(
    "width, limits",
    [
        (2, {}),
        (5, {"LEADERS_TRIED": 0, "TILE_PARTS": 16}),
        (2, {"LEADERS_TRIED": 0, "TILE_PARTS": 8, "CROWD_PARTS": 1}),
    ],
)
def test_groups_match_brute_force(spark, monkeypatch, width, limits):
    for name, value in (limits | {"TILE_BYTES": 20_000}).items():
        monkeypatch.setattr(near_duplicates, name, value)
    rng = random.Random(width)
    base = generate_text(rng, 5)
    chain = [generate_text(rng, 5)]
    words = [f"w{n}" for n in range(120)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 12 // width))
    texts = [
        apply_random_edits(rng, base, rng.randrange(30 // width)) for _ in range(90)
    ] + chain
    texts += [" ".join(words[: n_shingles + width - 1]) for n_shingles in (100, 80, 63)]
    texts += [base.upper(), "ONE", "one two", *(generate_text(rng) for _ in range(10))]
    rng.shuffle(texts)
    rows = corpora.with_edge_case_rows(texts)
    df = corpora.with_conflicting_columns(
        documents(spark, rows), "kept", "signature", "node"
    )
    assert_rows_equal(
        group_near_duplicates(df, width), brute_force_duplicate_groups(rows, width)
    )


def test_pruning_drops_outliers_without_losing_matches(spark, monkeypatch):
    def make_variant(prefix, n_shared, n_unique):
        return " ".join(
            [
                *(f"w{n}" for n in range(n_shared)),
                *(f"{prefix}-{n}" for n in range(n_unique)),
            ]
        )

    members = [make_variant(n, 100, n % 3) for n in range(20)]
    # A subset and a superset at exactly 80% Jaccard, a match to only one member, three near misses.
    matches = [
        make_variant("a", 80, 0),
        make_variant("b", 100, 25),
        f"{members[2]} {make_variant('c', 0, 25)}",
    ]
    outliers = [
        make_variant("d", 79, 0),
        make_variant("e", 100, 26),
        make_variant("f", 88, 12),
    ]
    rows = [
        (n, 0 if n < 20 else n, text)
        for n, text in enumerate([*members, *matches, *outliers])
    ]
    nodes = create_df(spark, rows, "node bigint, part bigint, text string")
    assignments = nodes.selectExpr(
        "0L AS host", "part", "node", "octet_length(text) AS size"
    )
    monkeypatch.setattr(near_duplicates, "TILE_BYTES", 1000)
    matcher = near_duplicates._SimilarityMatcher(1, 80, HammingScheme())
    candidates = near_duplicates._prune_assignments(
        assignments, nodes.drop("part"), matcher
    )
    assert_rows_equal(candidates.select("node"), [(n,) for n in range(23)])


def test_groups_match_brute_force_with_pooled_component(spark, monkeypatch):
    for name, value in {
        "LEADERS_TRIED": 1,
        "TILE_BYTES": 8000,
        "POOLING_TILES": 1,
    }.items():
        monkeypatch.setattr(near_duplicates, name, value)
    rng = random.Random(3)
    texts = [generate_text(rng, 5)]
    for _ in range(150):
        texts.append(
            apply_random_edits(rng, rng.choice(texts[:30]), rng.randrange(1, 14))
        )
    rows = list(enumerate(texts))
    assert_rows_equal(
        group_near_duplicates(documents(spark, rows), 2),
        brute_force_duplicate_groups(rows, 2),
    )


@pytest.mark.parametrize("vocabulary", [10**9, 40])
def test_intermediate_rows_scale_linearly_for_templated_pages(
    spark, background, monkeypatch, vocabulary
):
    """Pages are about 74% similar: below the match threshold, but their signatures are close."""
    row_counter = IntermediateRowCounter(monkeypatch)

    def generate_page(rng):
        random_words = (f"own{rng.randrange(vocabulary)}" for _ in range(30))
        return " ".join([*(f"w{n}" for n in range(170)), *random_words])

    def materialize_and_shard(df, *args):
        """Materialize the rows shuffled into tiles so that they are counted too."""
        return in_shards(save(df).rows, *args)

    def count_intermediate_rows(size):
        rng = random.Random(size)
        texts = [generate_page(rng) for _ in range(size)]
        df = documents(spark, enumerate([*texts, apply_random_edits(rng, texts[7], 8)]))
        groups, row_counts = row_counter.during(
            lambda: group_near_duplicates(df, 2).collect()
        )
        assert [(row.doc_id, row.component_id) for row in groups if not row.kept] == [
            (size, 7)
        ]
        return sum(row_counts)

    monkeypatch.setattr(near_duplicates, "in_shards", materialize_and_shard)
    baseline, doubled = (
        background(count_intermediate_rows, size) for size in (400, 800)
    )
    assert doubled.result() < 2.3 * baseline.result()


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(random.Random(1))
    rows = [
        (5, text),
        (2, f"{text} more"),
        (2, f"{text} more"),
        (7, None),
        (8, None),
        (None, "a"),
    ]
    df = corpora.with_conflicting_columns(documents(spark, rows), "key")
    assert_rows_equal(drop_near_duplicates(df), [(*row, "clash") for row in rows[2:]])


def test_deduplication_keeps_one_row_when_near_duplicates_share_an_id(spark):
    rng = random.Random(2)
    texts = {3: generate_text(rng), None: generate_text(rng)}
    rows = [
        (doc_id, f"{text} {suffix}")
        for doc_id, text in texts.items()
        for suffix in "abc"
    ]
    assert_rows_equal(
        drop_near_duplicates(documents(spark, rows)).select("doc_id"), [(3,), (None,)]
    )


def test_handles_empty_input_and_rejects_unsupported_threshold(spark):
    assert_rows_equal(group_near_duplicates(documents(spark, [])), [])
    with pytest.raises(ValueError, match="too few errors"):
        group_near_duplicates(documents(spark, []), min_percent=60)


def test_report_on_sample_data_matches_brute_force_and_sql(spark, data_dir):
    rows = corpora.read_rows(data_dir / "sf0.01", "documents", "doc_id", "text")
    report = near_duplicate_groups(spark, str(data_dir / "sf0.01"))
    assert_rows_equal(report, brute_force_duplicate_groups(rows, 2))
    assert_matches_sql_definition(report, data_dir / "sf0.01", "near_duplicate_groups")
