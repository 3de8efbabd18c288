"""Operators that split hot keys to handle skew match brute-force results."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, groupby, product

import pytest

from depotlens.operators import pairs, sequences, similarity
from tests.support import assert_rows_equal, create_df, rows_of

draw = random.Random(3)
EVENTS = [
    (
        draw.choice(["hot", "hot", f"cold{draw.randrange(20)}"]),
        time,
        draw.choice([None, 1, 2, 9]),
    )
    for time in range(200)
]
PROBES = [
    (n, draw.choice(["hot", "cold1", None]), draw.choice([None, -1, n, n]))
    for n in range(99)
]
# Small sets over few items, to produce many duplicates and near-duplicates, plus five large sets.
SETS = {n: set(draw.sample("abcdefghij", draw.randint(1, 8))) for n in range(600)}
SETS |= {600 + n: {*"abc", *map(str, range(n, 40))} for n in range(5)}
# Even the rarest item appears in hundreds of these sets, which forces longer signatures.
DENSE_SETS = {
    n: set(map(str, draw.sample(range(24), draw.randint(1, 7)))) for n in range(2000)
}
NAMES = [
    "".join(letters)
    for size in range(4)
    for letters in product("aé\U0001f600", repeat=size)
]


@pytest.fixture(scope="module")
def results(spark, background):
    events = create_df(spark, EVENTS, "key string, time bigint, value bigint")
    probes = create_df(spark, PROBES, "id bigint, key string, asked bigint")
    set_items, dense_set_items = (
        create_df(
            spark,
            [(n, item) for n in sets for item in sets[n]],
            "id bigint, item string",
        )
        for sets in (SETS, DENSE_SETS)
    )
    windows = {
        "place": sequences.ordinal(),
        "before": sequences.lag("value"),
        "after": sequences.lead("value"),
        "total": sequences.sum_before("value"),
        "peak": sequences.max_before("value"),
    }
    tasks = {
        "similar": lambda: similarity.find_similar_sets(
            set_items, Fraction(7, 10), min_size=2
        ),
        "crowd": lambda: similarity.find_similar_sets(dense_set_items, Fraction(4, 5)),
        "frequent": lambda: pairs.count_frequent_pairs(set_items, 5),
        "edits": lambda: similarity.find_single_edit_pairs(
            create_df(spark, zip(NAMES), "name string")
        ),
        "windows": lambda: sequences.with_window_columns(
            events, ["key"], ["time"], ranges=7, **windows
        ),
        "global": lambda: sequences.with_window_columns(
            events, [], ["time"], ranges=5, place=windows["place"]
        ),
        "as of": lambda: sequences.as_of_join(
            probes, events, "key", "asked", "time", ranges=7
        ),
        "blocks": lambda: pairs.find_matching_pairs(
            events, ["key"], "time_a < time_b", block_rows=16
        ),
    }
    futures = {
        key: background(lambda task=task: rows_of(task()))
        for key, task in tasks.items()
    }
    return lambda key: futures[key].result()


def test_window_functions_span_range_partitions(results):
    expected = []
    for _, group in groupby(sorted(EVENTS), key=lambda row: row[0]):
        rows = list(group)
        values = [None, *(row[2] for row in rows), None]
        for row_num, row in enumerate(rows, start=1):
            preceding = [value for value in values[:row_num] if value is not None]
            lag_lead = values[row_num - 1], values[row_num + 1]
            expected.append(
                (*row, row_num, *lag_lead, sum(preceding), max(preceding, default=None))
            )
    assert_rows_equal(results("windows"), expected)


def test_row_numbering_without_partition_key(results):
    assert_rows_equal(results("global"), [(*row, row[1] + 1) for row in EVENTS])


def test_as_of_join_matches_latest_row_at_or_before_timestamp(results):
    def find_latest_event(key, as_of):
        rows = [
            row[1:]
            for row in EVENTS
            if row[0] == key and as_of is not None and row[1] <= as_of
        ]
        return max(rows, default=None)

    assert_rows_equal(
        results("as of"), [(*probe, find_latest_event(*probe[1:])) for probe in PROBES]
    )


def test_block_self_join_returns_each_pair_once(results):
    expected = [(*a, *b[1:]) for a, b in combinations(EVENTS, 2) if a[0] == b[0]]
    assert_rows_equal(results("blocks"), expected)


def test_frequent_pair_counts_include_largest_sets(results):
    item_counts = Counter(item for items in SETS.values() for item in items)
    pair_counts = Counter(
        pair for items in SETS.values() for pair in combinations(sorted(items), 2)
    )
    expected = [
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= 5
    ]
    assert_rows_equal(results("frequent"), expected)


@pytest.mark.parametrize(
    ("key", "sets", "threshold", "min_size"),
    [("similar", SETS, Fraction(7, 10), 2), ("crowd", DENSE_SETS, Fraction(4, 5), 1)],
)
def test_similar_sets_match_brute_force_jaccard(
    results, key, sets, threshold, min_size
):
    numerator, denominator = threshold.as_integer_ratio()
    expected = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(sets.items(), 2)
        if denominator * len(x & y) >= numerator * len(x | y)
        and min(len(x), len(y)) >= min_size
    ]
    assert_rows_equal(results(key), expected)


def test_edit_distance_counts_code_points(results):
    def is_one_edit_apart(shorter, longer):
        if len(shorter) == len(longer):
            return sum(x != y for x, y in zip(shorter, longer)) == 1
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    expected = [
        sorted(pair) for pair in combinations(NAMES, 2) if is_one_edit_apart(*pair)
    ]
    assert_rows_equal(map(sorted, results("edits")), expected)
