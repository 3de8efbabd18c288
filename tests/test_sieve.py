"""Test that the Bloom filter has no false negatives and few false positives."""

import pytest

from depotlens.operators import sieve
from depotlens.plans.warehouse import tables
from tests.support import rows_of


@pytest.mark.parametrize("words, others", [(sieve.MAX_WORDS, 1000), (1, 18_000)])
def test_bloom_filter_keeps_all_matching_rows_including_duplicates(
    spark, monkeypatch, words, others
):
    monkeypatch.setattr(sieve, "MIN_KEYS", 0)
    monkeypatch.setattr(sieve, "MAX_WORDS", words)
    df = spark.range(20_000).selectExpr("id", "string(nullif(id DIV 2, 7)) AS key")
    keys_df = df.filter("id < 2000").select("key")
    retained_ids = sorted(
        row[0] for row in rows_of(sieve.BloomFilter(keys_df, 1000).sift(df, "key"))
    )
    assert (
        retained_ids[:2000] == list(range(2000)) and len(retained_ids) <= 2000 + others
    )
