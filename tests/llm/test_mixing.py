import dataclasses
import random
import re
import statistics
import struct
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from depotlens.llm import mixing
from depotlens.llm.mixing import assign_round_robin_weights, permute, plan_mix
from depotlens.llm.queries import source_mix
from tests.llm import corpora
from tests.support import assert_rows_equal, create_df, rows_of

SCHEMA = "doc_id bigint, source string, text string"


def compute_reference_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    remaining_weights = {source: 1 + n % 3 for n, source in enumerate(sources)}
    targets = {}
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(
            remaining_weights.values()
        )
        capped = [
            s
            for s, weight in remaining_weights.items()
            if scale * weight > 3 * sizes[s]
        ]
        if not capped:
            return targets | {
                source: scale * weight for source, weight in remaining_weights.items()
            }
        for source in capped:
            targets[source] = 3 * sizes[source]
            del remaining_weights[source]


def assert_meets_targets(usage, rows):
    sizes, sampled_counts = Counter(), Counter()
    for _, source, text in rows:
        sizes[source] += len(corpora.tokenize_whitespace(text))
    targets = compute_reference_targets(sizes)
    assert_rows_equal(
        [row[:4] for row in usage],
        [
            (n, len(corpora.tokenize_whitespace(t)), sizes[s], float(targets[s]))
            for n, s, t in rows
        ],
    )
    for row in usage:
        full_epochs = int(row.target // max(row.source_size, 1))
        assert full_epochs * row.size <= row.taken <= min(full_epochs + 1, 3) * row.size
        sampled_counts[row.source] += row.taken
    assert dict(sampled_counts) == pytest.approx(targets, abs=0.5001)


@pytest.fixture(scope="module")
def rows():
    """Return documents in which each word encodes its document ID and position."""
    rng = random.Random(1)
    sources = ["a"] * 150 + ["B"] * 2 + ["é"] * 30 + [None] * 12 + ["c"] * 9
    return [
        (n, source, " ".join(f"{n}:{i}" for i in range(rng.randrange(60))))
        for n, source in enumerate(sources)
    ]


@pytest.mark.parametrize("size", [1, 2, 97, 1000])
def test_permutations_are_one_to_one(spark, size):
    permutations = [permute(F.col("id"), F.lit(size), F.lit(key)) for key in (1, 2)]
    first, second = zip(*spark.range(size).select(permutations).collect())
    assert sorted(first) == sorted(second) == list(range(size))
    assert size < 97 or abs(statistics.correlation(first, second)) < 0.3


def test_mix_is_independent_of_window_size(spark, rows, monkeypatch):
    df = create_df(spark, rows, SCHEMA)

    def build_blocks():
        return plan_mix(
            df, assign_round_robin_weights(df), block_words=8, shard_blocks=2
        ).blocks()

    single_window_rows = rows_of(build_blocks())
    monkeypatch.setattr(mixing, "WINDOW_BITS", 4)
    assert max(shard for shard, *_ in single_window_rows) >= 16 * 16
    assert_rows_equal(build_blocks(), single_window_rows)


def test_block_contents_match_reported_usage(spark, rows):
    df = create_df(spark, rows, SCHEMA)
    mix = plan_mix(df, assign_round_robin_weights(df), block_words=16, shard_blocks=50)
    usage = mix.usage().collect()
    blocks = mix.blocks().collect()
    assert_meets_targets(usage, rows)
    assert sorted(50 * block.shard + block.slot for block in blocks) == list(
        range(mix.n_slots)
    )
    sampled_counts = Counter()
    partial_blocks = Counter()
    for block in blocks:
        doc_ids = [int(word.split(":")[0]) for word in block.text.split(" ")]
        assert (
            len(doc_ids) == block.n_words
            and list(dict.fromkeys(doc_ids)) == block.doc_ids
        )
        assert {rows[doc_id][1] for doc_id in doc_ids} == {block.source}
        sampled_counts.update(doc_ids)
        partial_blocks[block.source, block.epoch] += block.n_words < 16
    assert (
        sampled_counts == Counter({row.doc_id: row.taken for row in usage})
        and max(partial_blocks.values()) == 1
    )

    repartitioned_mix = plan_mix(
        df.repartition(5),
        assign_round_robin_weights(df),
        block_words=16,
        shard_blocks=50,
    )
    assert_rows_equal(repartitioned_mix.blocks(), map(tuple, blocks))


def reference_xxhash64(type_codes, *values):
    """Compute Spark's ``xxhash64`` of int (type code ``i``) and bigint (``q``) values."""
    digest = 42
    for type_code, value in zip(type_codes, values):
        digest = xxhash.xxh64_intdigest(struct.pack(f"<{type_code}", value), digest)
    return digest - (digest >> 63 << 64)


def reference_permutation(size, key, key_type="q"):
    positions = list(range(size))
    for step in range(mixing.PERMUTATION_STEPS):
        pairs = (
            (i, (reference_xxhash64(f"{key_type}i", key, step) - i) % size)
            for i in positions
        )
        positions = [
            pair[reference_xxhash64(f"{key_type}iq", key, step, max(pair)) < 0]
            for pair in pairs
        ]
    return positions


def test_packing_and_slots_match_python_reference(spark):
    rng = random.Random(6)
    seed = 9
    block_words = 7
    shard_blocks = 5
    sources = rng.choices(["a", "b", "c", None], [9, 5, 1, 2], k=40)
    texts = [[f"{n}-{i}" for i in range(rng.randrange(25))] for n in range(40)]
    df = create_df(spark, zip(range(40), sources, map(" ".join, texts)), SCHEMA)
    mix = plan_mix(
        df, assign_round_robin_weights(df), 1.0, 3, block_words, shard_blocks, seed
    )
    streams = {source: [] for source in ("a", "b", "c", None)}
    for _, doc_id in sorted(rows_of(mix.sizes.select("order", "doc_id"))):
        streams[sources[doc_id]] += texts[doc_id]
    targets = compute_reference_targets(
        {source: len(words) for source, words in streams.items()}
    )

    queues = {source: [] for source in streams}
    for source_no, (source, words) in enumerate(streams.items(), start=1):
        n_full_blocks = len(words) // block_words
        remaining = int(targets[source] + 0.5)
        for epoch in range(3):
            for block in [
                *reference_permutation(
                    n_full_blocks, reference_xxhash64("iiq", seed, source_no, epoch)
                ),
                n_full_blocks,
            ]:
                if sampled_words := words[block * block_words :][
                    : min(block_words, remaining)
                ]:
                    queues[source].append((epoch, sampled_words))
                    remaining -= len(sampled_words)
    draws = [source for source, queue in queues.items() for _ in queue]
    shards = [
        position // shard_blocks
        for position in reference_permutation(len(draws), seed, "i")
    ]
    expected = []
    for shard in sorted(set(shards)):
        shard_draws = [
            source for source, draw_shard in zip(draws, shards) if draw_shard == shard
        ]
        for source, slot in zip(
            shard_draws,
            reference_permutation(
                len(shard_draws), reference_xxhash64("iq", seed, shard)
            ),
        ):
            epoch, words = queues[source].pop(0)
            doc_ids = list(dict.fromkeys(int(word.split("-")[0]) for word in words))
            expected.append(
                (shard, slot, source, epoch, len(words), doc_ids, " ".join(words))
            )
    assert_rows_equal(mix.blocks(), expected)


def test_usage_is_computed_from_packed_blocks(spark):
    rows = [(1, "a", "x x x x x")] * 3 + [(None, "b", "y\ty  y")] * 2 + [(2, "b", " ")]
    df = create_df(spark, rows, SCHEMA)
    mix = plan_mix(df, assign_round_robin_weights(df), block_words=4)
    assert_meets_targets(mix.usage().collect(), rows)

    # Planned words that are never packed into a block must not count toward `taken`.
    partial_mix = dataclasses.replace(mix, documents=df.filter("source = 'a'"))
    packed_count = sum(
        len(block.text.split(" ")) for block in partial_mix.blocks().collect()
    )
    assert sum(row.taken for row in partial_mix.usage().collect()) == packed_count == 7


def test_shard_counts_have_multinomial_mean_and_variance(spark):
    df = create_df(spark, [(1, "a", "w " * 20_000), (2, "b", "w " * 20_000)], SCHEMA)
    weights = create_df(
        spark, [("a", 1.0), ("b", 3.0), ("none", 5.0)], "source string, weight double"
    )
    counts = plan_mix(df, weights, block_words=1, shard_blocks=100).shard_counts()
    counts = [count for _, _, count in rows_of(counts.filter("source_no = 1"))]
    assert statistics.mean(counts) == 25
    assert statistics.variance(counts) == pytest.approx(100 * 0.25 * 0.75, rel=0.25)


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (n, f"s{len(text or '') % 5}", text)
        for n, text in corpora.with_edge_case_rows(["a b", "c"])
    ]
    df = corpora.with_conflicting_columns(
        create_df(spark, rows, SCHEMA), "size", "bucket", "target"
    )
    assert_meets_targets(
        plan_mix(df, assign_round_robin_weights(df)).usage().collect(), rows
    )
    for rows in ([], [(1, None, None)]):
        df = create_df(spark, rows, SCHEMA)
        mix = plan_mix(df, assign_round_robin_weights(df))
        assert_rows_equal(mix.usage(), [(1, 0, 0, 0.0, 0, None)] * len(rows))
        assert_rows_equal(mix.blocks(), [])


def test_report_on_sample_data_runs_without_python_udfs(spark, data_dir):
    report = source_mix(spark, str(data_dir / "sf0.01"))
    rows = corpora.read_rows(
        data_dir / "sf0.01", "documents", "doc_id", "source", "text"
    )
    assert_meets_targets(report.collect(), rows)
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and not re.search(r"BroadcastHashJoin .*block#", plan)
