import functools
import random

import pytest

from depotlens.llm.queries import document_tokens
from depotlens.llm.token_counts import (
    UnigramModel,
    count_tokens,
    read_piece_probabilities,
)
from tests.llm import corpora
from tests.llm.corpora import documents


def assert_optimal_segmentation(actual_rows, texts, pieces):
    byte_cost = 10 - min(pieces.values())
    max_piece_length = max(map(len, pieces))

    @functools.cache
    def score_best_segmentation(word):
        """Return the minimum (cost, token count), trying every leading piece of every suffix."""
        best = {len(word): (0, 0)}
        for pos in reversed(range(len(word))):
            n_bytes = len(word[pos].encode())
            prefixes = {
                word[pos : pos + n] for n in range(1, max_piece_length + 1)
            } & pieces.keys()
            candidates = [
                (1, n_bytes * byte_cost, n_bytes),
                *((len(p), -pieces[p], 1) for p in prefixes),
            ]
            best[pos] = min(
                (cost + best[pos + n][0], k + best[pos + n][1])
                for n, cost, k in candidates
            )
        return best[0]

    for row, text in zip(actual_rows, texts, strict=True):
        words = [f"▁{word}" for word in corpora.tokenize_whitespace(text)]
        scores = [score_best_segmentation(word) for word in words]
        assert (row.n_words, row.n_tokens) == (
            len(words),
            sum(n_tokens for _, n_tokens in scores),
        )
        assert row.log_probability == pytest.approx(-sum(cost for cost, _ in scores))


def test_token_counts_match_reference_segmentation(spark):
    rng = random.Random(1)
    # Integer costs make ties common.
    vocabulary = {
        "".join(rng.choices("▁abcé", k=rng.randint(1, 4))) for _ in range(150)
    }
    pieces = {piece: -float(rng.randint(1, 6)) for piece in sorted(vocabulary)}
    rows = corpora.with_edge_case_rows(
        ["".join(rng.choices("aabbcé😀 ", k=60)) for _ in range(100)]
    )
    docs_df = corpora.with_conflicting_columns(documents(spark, rows), "n_tokens")
    model = UnigramModel.of(pieces)
    assert_optimal_segmentation(
        count_tokens(docs_df, model).collect(), [text for _, text in rows], pieces
    )
    assert not count_tokens(documents(spark, []), model).collect()
    assert count_tokens(documents(spark, [(1, None)]), model).first()[2:] == (0, 0, 0)


def test_long_word_segmentation_is_globally_optimal(spark):
    rng = random.Random(2)
    pieces = {"▁": -1.0, "a": -3.0, "b": -3.0, "ab": -1.0, "abab": -2.0, "bé": -2.0}
    texts = [("ab" * 5000)[:length] for length in (254, 255, 256, 257, 512, 10_000)]
    texts += ["😀" * 2000, "ab " + "".join(rng.choices("aabbé😀", k=20_000)) + " ab"]
    counts_df = count_tokens(
        documents(spark, list(enumerate(texts))), UnigramModel.of(pieces)
    )
    assert_optimal_segmentation(sorted(counts_df.collect()), texts, pieces)


def test_report_matches_reference_with_public_vocabulary(spark, data_dir):
    folder = data_dir / "sf0.001"
    texts = [
        text
        for _, text in sorted(corpora.read_rows(folder, "documents", "doc_id", "text"))
    ]
    actual_rows = sorted(document_tokens(spark, str(folder)).collect())
    assert_optimal_segmentation(actual_rows, texts, read_piece_probabilities())
