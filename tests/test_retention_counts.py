"""Test that retained row counts derive the table name once per file rather than once per row."""

from depotlens.operators.tables import LAYOUTS
from depotlens.plans.warehouse import build, recovery
from tests.support import assert_rows_equal, create_df, get_pre_aggregation_steps
from tests.test_storage import OUTPUT_FORMATS


def test_file_paths_are_not_split_before_aggregation(spark, tmp_path):
    for row_count in (2, 3):
        authors_df = create_df(
            spark, [("A", None)] * row_count, "author string, name string"
        )
        build.release(
            {"author": authors_df}, str(tmp_path), build.DEFAULT_PUBLICATION, keep=2
        )
    counts_df = recovery._count_stored_rows(spark, str(tmp_path))
    expected = dict.fromkeys(LAYOUTS, (0, 0)) | {"author": (3, 5)}
    assert_rows_equal(
        counts_df,
        [(fmt, name, *expected[name]) for fmt in OUTPUT_FORMATS for name in LAYOUTS],
    )
    plan_steps = get_pre_aggregation_steps(counts_df)
    assert "file_path" in plan_steps and "split(" not in plan_steps
