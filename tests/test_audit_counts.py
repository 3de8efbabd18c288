"""Tests that the audit counts every row but extracts the output format only once per file."""

from depotlens.plans.warehouse import build, storage
from tests.support import assert_rows_equal, create_df, get_pre_aggregation_steps
from tests.test_storage import OUTPUT_FORMATS


def test_path_regex_is_not_evaluated_per_row(spark, tmp_path):
    authors_df = create_df(
        spark, [("A", "two\nlines"), (None, None)] * 2, "author string, name string"
    )
    build.release({"author": authors_df}, str(tmp_path), "weekly")
    counts_df = storage._row_counts(
        spark, storage._find_copies(spark, str(tmp_path), keep=1)
    )
    assert_rows_equal(
        counts_df.select("copy", "count"), [(fmt, 4) for fmt in OUTPUT_FORMATS]
    )
    steps = get_pre_aggregation_steps(counts_df)
    assert "file_path" in steps and "regexp_extract" not in steps
