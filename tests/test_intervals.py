"""Interval sums match brute force, and only hot keys incur the ranking and blocking overhead."""

from pyspark.sql import functions as F

from depotlens.operators.intervals import aggregate_intervals
from tests.support import IntermediateRowCounter, assert_rows_equal, create_df, rows_of

POINTS = [(0, pos, pos) for pos in range(100)] + [
    (key, 5, key) for key in range(1, 1000)
]
INTERVALS = [(0, n, n, 3 * n) for n in range(50)] + [
    (key, 0, key % 7, 9) for key in range(1, 1100)
]


def test_only_hot_keys_are_ranked(spark, monkeypatch):
    points = create_df(spark, POINTS, "key bigint, at bigint, total bigint")
    intervals = create_df(
        spark, INTERVALS, "key bigint, name bigint, low bigint, high bigint"
    )
    rows, peak_rows = IntermediateRowCounter(monkeypatch).largest_during(
        lambda: rows_of(
            aggregate_intervals(
                intervals, points, "key", [F.sum("total").alias("total")]
            )
        )
    )
    matches = {
        (key, name): [
            total
            for point_key, pos, total in POINTS
            if point_key == key and low <= pos < high
        ]
        for key, name, low, high in INTERVALS
    }
    assert_rows_equal(
        rows,
        [(*interval, sum(totals)) for interval, totals in matches.items() if totals],
    )
    assert peak_rows <= 200
