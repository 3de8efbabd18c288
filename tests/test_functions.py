"""Unit tests for column expressions."""

from datetime import date

from pyspark.sql import functions as F

from depotlens.functions import dates, text, versions
from depotlens.operators.staging import clean_requires
from tests.archives import TIMESTAMP_CASES
from tests.support import create_df, rows_of


def evaluate(spark, column_fn, values, data_type="string"):
    df = create_df(
        spark, [(value,) for value in values], f"value {data_type}"
    ).repartition(1)
    return dict(rows_of(df.select("value", column_fn("value"))))


def test_timestamps_are_parsed_strictly_in_utc(spark):
    assert evaluate(spark, dates.text_to_epoch, TIMESTAMP_CASES) == TIMESTAMP_CASES


def test_epoch_to_date_uses_utc(spark):
    cases = {
        -1: date(1969, 12, 31),
        0: date(1970, 1, 1),
        86399: date(1970, 1, 1),
        2**62: None,
    }
    assert evaluate(spark, dates.epoch_to_date, cases, "bigint") == cases


def test_composite_keys_are_null_if_any_part_is_null(spark):
    parts_df = create_df(
        spark, [("A", "b"), ("A", None), (None, "b")], "x string, y string"
    )
    keys_df = parts_df.select(
        text.dist_version_key("x", "y"), text.release_key("x", "y")
    )
    assert rows_of(keys_df) == [("A b", "A/b"), (None, None), (None, None)]


def test_has_prefix_ignores_ascii_case_only(spark):
    cases = {
        "tASK-x": True,
        "Tasks-x": False,
        "TasK-x": False,
        "x\nTask-": False,
        "a.b": True,
    }
    cases["axb"] = False
    assert (
        evaluate(spark, lambda name: text.has_prefix(name, ["Task-", "a."]), cases)
        == cases
    )


def test_clean_requires_normalizes_version_and_core_idempotently(spark):
    cases = {
        ">= 1.2, < 2.0": ("1.22.0", 5.0),
        "V2_01": ("2_01", 5.0),
        "< 3": ("< 3", 5.0),
        " v1": (" v1", 5.0),
        "1.10": ("1.10", 5.0),
        None: ("0", 5.0),
        "v": ("0", 0.0),
        "": ("0", 0.0),
    }
    cleaned_df = clean_requires(
        create_df(spark, [(raw, 5.0) for raw in cases], "version string, core double")
    )
    assert (
        rows_of(cleaned_df)
        == rows_of(clean_requires(cleaned_df))
        == list(cases.values())
    )


def assert_ascending(spark, key_fn, groups, invalid):
    """Assert sort keys match within a group, ascend across groups and are null if invalid."""
    keys = evaluate(
        spark, key_fn, [version for group in groups for version in group] + invalid
    )
    assert all(len({keys[version] for version in group}) == 1 for group in groups)
    group_keys = [keys[group[0]] for group in groups]
    assert group_keys == sorted(set(group_keys))
    assert all(keys[version] is None for version in invalid)


def test_decimal_versions_compare_exactly(spark):
    groups = [
        ["0", "00.0"],
        ["1.1", "1.10"],
        ["1.1" + "0" * 50 + "1"],
        ["1.9"],
        ["10"],
        ["9" * 60],
    ]
    assert_ascending(
        spark, versions.decimal_order, groups, ["1.", "v1", "1.2.3", "1\n", None]
    )


def test_dotted_versions_compare_by_segment(spark):
    groups = [
        ["0.0.0"],
        ["0.0.1"],
        ["1.2.3", "1.02.3.0"],
        ["1.2.3.0.1"],
        ["1.2.10"],
        ["1.10.0"],
    ]
    assert_ascending(spark, versions.dotted_order, groups, ["1.2", "1..2.3", None])


def test_release_order_supports_decimal_and_dotted_versions(spark):
    groups = [
        ["1", "1.0.0"],
        ["1.002003", "v1.2.3"],
        ["1.10.0", "1.01"],
        ["1.1", "1.10_01"],
        ["1000"],
    ]
    assert_ascending(spark, versions.release_order, groups, ["any", "", None])


def test_version_ranges_match_expected_versions(spark):
    candidates = ["1.0", "1.0.1", "1.5", "2.0"]
    cases = {
        "1.5": ["1.5", "2.0"],
        ">1.0": ["1.0.1", "1.5", "2.0"],
        ">= v1.0.1, < 2": ["1.0.1", "1.5"],
        "<= 1.0": ["1.0"],
        " == 1.50": ["1.5"],
        "!= 1.5, !=1, != 1.500": ["1.0.1", "2.0"],
        "1.0_01, != 3": ["1.0.1", "1.5", "2.0"],
        "> 2, < 1": [],
        "2, soon": candidates,
        "any": candidates,
        None: candidates,
    }

    def filter_candidates(version_range):
        def is_in_range(version):
            key = versions.version_sort_key(version)
            return F.exists(intervals, lambda x: (key >= x["low"]) & (key < x["high"]))

        intervals = versions.version_intervals(version_range)
        return F.filter(F.lit(candidates), is_in_range)

    assert evaluate(spark, filter_candidates, cases) == cases
