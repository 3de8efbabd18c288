"""Source ages are exact whether or not a source covers one of the latest uploads."""

import datetime as dt

from depotlens.operators import sieve
from depotlens.sources.catalog import Sources
from depotlens.sources.freshness import source_age
from tests.support import assert_rows_equal, write_archive


def test_only_stale_sources_are_joined_to_full_history(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sieve, "MIN_KEYS", 1)
    folder = write_archive(
        tmp_path,
        src_uploads=[(n, "D", str(n), "A", f"f{n}", n) for n in range(200)],
        src_testers=[("D", str(n), 1, 0, 0, 0) for n in range(198)],
        src_meta_distribution=[(n, f"A/f{n}", 1, None) for n in range(50)],
    )
    ages_df = source_age(Sources.in_folder(spark, str(folder)), dt.date(2025, 1, 1))
    expected = {"uploads": 199, "tickets": None, "testers": 197, "metadata": 49}
    assert_rows_equal(ages_df.select("source", "newest"), expected.items())
    assert not any("src_testers" in path for path in ages_df.inputFiles())
