import hashlib
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext

from depotlens.llm.batches import in_shards, map_groups
from depotlens.llm.kernels.fm_index import FMIndex, WaveletTree, encode_by_frequency
from depotlens.llm.kernels.ragged import counts_to_bounds
from depotlens.llm.queries import repeated_passages
from depotlens.llm.substrings import _WindowMatcher, remove_repeated_passages
from tests.llm import corpora
from tests.llm.corpora import documents, generate_text, tokenize_whitespace, windows
from tests.support import assert_matches_sql_definition, assert_rows_equal


def reference_substring_dedup(rows, width):
    first_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for window in windows(tokenize_whitespace(text), width):
            first_doc_ids.setdefault(window, doc_id)
    for doc_id, text in rows:
        words = tokenize_whitespace(text)
        doc_windows = [] if doc_id is None else windows(words, width)
        removed = {
            pos + n
            for pos, w in enumerate(doc_windows)
            if first_doc_ids[w] < doc_id
            for n in range(width)
        }
        kept_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        yield doc_id, len(words), len(removed), kept_text


def test_wavelet_tree_ranks_correctly_with_size_near_entropy():
    rng = np.random.default_rng(0)
    sequence = np.unique(rng.zipf(1.5, 3000), return_inverse=True)[1]
    tree = WaveletTree(sequence)
    symbols = rng.choice(sequence, 500)
    positions = rng.integers(0, 3001, (2, 500))
    expected = [
        [np.sum(sequence[:pos] == s) for s, pos in zip(symbols, row)]
        for row in positions
    ]
    symbol_offsets = [np.sum(sequence < symbol) for symbol in symbols]
    assert (
        tree.sorted_places(symbols, positions) - symbol_offsets
    ).tolist() == expected
    entropy = -np.log2(np.bincount(sequence)[sequence] / 3000).mean()
    bits = 64 * sum(len(level.words) for level in (tree.top.bits, *tree.levels))
    assert bits / 3000 < entropy + 1 < np.log2(sequence.max())


@pytest.mark.parametrize("min_length", [1, 4])
def test_matching_statistics_match_brute_force_search(min_length):
    rng = random.Random(1)
    corpus, queries = (
        ["".join(rng.choices("1123", k=n % 14)) for n in range(60)] for _ in "ab"
    )
    doc_ids, id_limits = ([rng.randrange(20) for _ in range(60)] for _ in "ab")

    def encode(texts):
        return np.array(list("".join(texts)), int), counts_to_bounds(
            list(map(len, texts))
        )

    index = FMIndex(*encode(corpus), np.array(doc_ids), min_length)
    queries = queries + corpus
    id_limits = id_limits + doc_ids
    ignored = np.repeat([0, 1], 60)
    actual = zip(
        *index.matching_statistics(*encode(queries), np.array(id_limits), ignored)
    )
    for query, id_limit in zip(queries, id_limits):
        for start, (length, source_id) in zip(range(len(query)), actual):
            matches = [
                (start - end, doc_id)
                for end in range(start + min_length, len(query) + 1)
                for text, doc_id in zip(corpus, doc_ids)
                if doc_id < id_limit and query[start:end] in text
            ]
            assert (-length, source_id) == min(matches) if matches else length == 0


def test_fm_index_is_under_half_the_text_size(data_dir):
    def get_total_bytes(obj):
        attributes = vars(obj).values() if hasattr(obj, "__dict__") else ()
        return getattr(obj, "nbytes", 0) + sum(map(get_total_bytes, attributes))

    texts = corpora.read_rows(data_dir / "sf0.01", "documents", "text")
    words = [word for (text,) in texts for word in tokenize_whitespace(text)][:256_000]
    symbols = encode_by_frequency(
        pa.array(words).dictionary_encode().indices.to_numpy()
    )
    index = FMIndex(symbols, np.arange(0, 256_001, 16), np.arange(16_000), 13)
    assert get_total_bytes(index) < 0.5 * len(" ".join(words).encode())


def test_first_document_per_route_is_not_queried(monkeypatch):
    query_counts = []
    original_search = FMIndex.matching_statistics

    def search_spy(index, symbols, bounds, before, ignored):
        query_counts.append(len(before))
        return original_search(index, symbols, bounds, before, ignored)

    monkeypatch.setattr(FMIndex, "matching_statistics", search_spy)
    rows = [(1, 0, "a b c d", 5, 5), (1, 1, "x b c d", 7, 7), (2, 2, "p q r", 9, 12)]
    shard = pa.table(
        list(zip(*rows)), ["route", "digest", "text", "first_id", "last_id"]
    )
    expected = [(1, 1, 7, False, 1, 4, 5), (2, 2, 9, True, 0, 3, 9)]
    assert list(zip(*_WindowMatcher(3).search(shard))) == expected
    assert not list(zip(*_WindowMatcher(3).search(shard[:1])))
    assert query_counts == [2, 0]


def test_each_task_processes_multiple_shards(spark):
    def get_partition_id(shard):
        return [[TaskContext.get().partitionId()]]

    tasks_df = map_groups(
        in_shards(spark.range(40_000), 2000, "id"), get_partition_id, "task int"
    )
    assert_rows_equal(
        tasks_df.groupBy("task").count(), [(task, 250) for task in range(8)]
    )


def test_bucketed_join_shuffles_only_unbucketed_side(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    docs_df = documents(session, enumerate(["the same three words"] * 2))
    result = remove_repeated_passages(docs_df, window=3)
    assert_rows_equal(result.select("doc_id", "n_removed"), [(0, 0), (1, 4)])
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Bucketed: true" in plan
    assert not session.catalog.listTables(pattern="buckets*")


@pytest.mark.parametrize(
    "width, max_passages, shard_bytes", [(13, 2000, 10**6), (6, 3, 5000)]
)
def test_substring_dedup_matches_reference(spark, width, max_passages, shard_bytes):
    rng = random.Random(width)
    shared_words = corpora.words(rng, 80)
    texts = [" ".join(rng.choices("aab", k=40)) for _ in range(30)] + ["again " * 40]
    for _ in range(60):
        start = rng.randrange(40)
        length = rng.choice([width - 1, width, width + 1, 40])
        texts.append(
            "\n".join(
                [
                    generate_text(rng, 1),
                    *shared_words[start : start + length],
                    generate_text(rng, 1),
                ]
            )
        )
    rows = corpora.with_edge_case_rows([*texts, texts[40], texts[41].upper()])
    rows.append((-5, corpora.EDGE_CASE_TEXTS[-1][5000:9000]))
    docs_df = corpora.with_conflicting_columns(
        documents(spark, rows), "spans", "text_hash", "route"
    )
    result = remove_repeated_passages(
        docs_df, width, max_passages, shard_bytes
    ).collect()
    assert_rows_equal(
        [(*row[:3], row.kept_text) for row in result],
        reference_substring_dedup(rows, width),
    )

    windows_by_doc = defaultdict(set)
    for doc_id, text in rows:
        windows_by_doc[doc_id].update(windows(tokenize_whitespace(text), width))
    for row in result:
        assert sum(span.end - span.start for span in row.spans) == row.n_removed
        for span in row.spans:
            assert (
                span.source_id < row.doc_id
                and windows_by_doc[span.source_id] & windows_by_doc[row.doc_id]
            )


def test_handles_empty_input_and_null_text(spark):
    assert_rows_equal(remove_repeated_passages(documents(spark, [])), [])
    assert_rows_equal(
        remove_repeated_passages(documents(spark, [(1, None)])), [(1, 0, 0, [], "")]
    )


def test_report_matches_reference_and_sql_definition(spark, data_dir):
    rows = corpora.read_rows(data_dir / "sf0.01", "documents", "doc_id", "text")
    expected = [
        (*fields, hashlib.sha256(kept_text.encode()).hexdigest())
        for *fields, kept_text in reference_substring_dedup(rows, 13)
    ]
    report_df = repeated_passages(spark, str(data_dir / "sf0.01"))
    assert_rows_equal(report_df, expected)
    assert_matches_sql_definition(report_df, data_dir / "sf0.01", "repeated_passages")
