"""Tests for toxicity model training and scoring. The insults are synthetic test data."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from depotlens.llm import toxicity, training
from depotlens.llm.queries import document_toxicity
from depotlens.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm import corpora
from tests.llm.corpora import documents
from tests.support import create_df

LABEL_SCHEMA = "doc_id bigint, label bigint"
INSULTS = ["blockheaded", "nincompoop", "featherbrain"]
MISSPELLED = ["blokheaded", "nincompooop", "FeatherBra1n"]


def text_with(rng, extra_words):
    words = corpora.words(rng, 80) + extra_words
    rng.shuffle(words)
    return " ".join(words)


def get_ngram_buckets(text):
    for word in corpora.tokenize_lowercase(
        "".join(char.lower()[0] for char in text or "")
    ):
        codes = [0, *map(ord, word), 0]
        for first, *rest in (
            ngram for n in (3, 4, 5, 6) for ngram in corpora.windows(codes, n)
        ):
            hash_value = first + 1
            for code in rest:
                hash_value = hash_value * 0x9E3779B1 % 2**32
                hash_value = (hash_value ^ hash_value >> 15 ^ code) * 0x85EBCA6B % 2**32
            yield (len(rest) - 2) * 2**19 + (hash_value >> 13)


def forward_pass(model, text):
    vectors = model.vectors[list(get_ngram_buckets(text))].tolist() or [
        [0] * len(model.output)
    ]
    mean = [math.fsum(column) / len(vectors) for column in zip(*vectors)]
    clean, toxic = (
        math.exp(np.dot(mean, model.output[:, n]) + model.bias[n]) for n in (0, 1)
    )
    return toxic / (clean + toxic)


def test_scores_match_reference_forward_pass(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(0, 5, (1 << toxicity.BUCKET_BITS, 3)).astype(np.float32)
    model = toxicity.ToxicityModel(
        vectors, rng.normal(size=(3, 2)), np.array([0.3, 0.1])
    )
    rows = corpora.with_edge_case_rows(
        ["a", "No, no.", corpora.generate_text(random.Random(1), 2, "cc")]
    )
    rows = [(doc_id, text and text[:300_000]) for doc_id, text in rows]
    for row in score_toxicity(documents(spark, rows), model).collect():
        assert row.score == pytest.approx(forward_pass(model, row.text), abs=1e-5)


@pytest.mark.parametrize("window", [1, 5, 64])
def test_windowing_does_not_drop_or_duplicate_subwords(monkeypatch, window):
    monkeypatch.setattr(toxicity, "WINDOW_BYTES", window)
    texts = [
        "",
        "a b",
        "😀語é",
        "",
        corpora.generate_text(random.Random(2), 2, "bb"),
        "unbrokenword",
    ]
    for text, *bag in zip(
        texts,
        *(array.to_pylist() for array in toxicity._build_ngram_bags(pa.array(texts))),
    ):
        assert dict(zip(*bag)) == Counter(get_ngram_buckets(text))


def test_peak_memory_is_bounded_for_long_text(monkeypatch):
    monkeypatch.setattr(toxicity, "WINDOW_BYTES", 1 << 13)
    texts = pa.array(corpora.EDGE_CASE_TEXTS[-1:])
    assert (
        corpora.measure_peak_bytes(lambda: all(toxicity._iter_subword_buckets(texts)))
        < 3 * texts.nbytes
    )


def test_local_and_distributed_training_learn_same_subword_vectors(spark, monkeypatch):
    rng = random.Random(3)
    train_rows = [
        (n, text_with(rng, ["nincompoop" if n % 2 else "kindly"])) for n in range(60)
    ]
    train_dfs = documents(spark, train_rows), create_df(
        spark, [(n, n % 2) for n in range(60)], LABEL_SCHEMA
    )
    model = fit_toxicity_model(*train_dfs, steps=3)
    trained_buckets = np.flatnonzero(model.vectors.any(axis=1))
    assert set(trained_buckets) == {
        bucket for _, text in train_rows for bucket in get_ngram_buckets(text)
    }
    scores = [forward_pass(model, text) for text in ("kindly", "", "nincompoop")]
    assert scores == sorted(set(scores))

    monkeypatch.setattr(training, "FETCHED_BYTES", 0)
    assert np.allclose(
        fit_toxicity_model(*train_dfs, steps=3).vectors, model.vectors, atol=1e-4
    )


def test_detects_unseen_misspellings_and_handles_edge_cases(spark):
    rng = random.Random(1)
    train_rows = [
        (n, text_with(rng, rng.choices(INSULTS, k=2 * (n % 5 == 0))))
        for n in range(200)
    ]
    labels = [*((n, int(n % 5 == 0)) for n in range(202)), (0, 1), (1, None), (None, 1)]
    train_rows.append((201, None))
    model = fit_toxicity_model(
        documents(spark, train_rows), create_df(spark, labels, LABEL_SCHEMA)
    )

    toxic_texts = [text_with(rng, [word] * 3) for word in MISSPELLED]
    rows = corpora.with_edge_case_rows(
        [*(text_with(rng, []) for _ in range(20)), *toxic_texts, "calm"]
    )
    docs_df = corpora.with_conflicting_columns(
        documents(spark, rows), "score", "predicted"
    )
    scored_rows = score_toxicity(docs_df, model).collect()
    assert [row.text for row in scored_rows if row.predicted] == toxic_texts
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert not score_toxicity(documents(spark, []), model).collect()


def test_predicts_non_toxic_when_a_training_class_is_missing(spark):
    docs_df = documents(spark, [(1, "some words"), (2, None)])
    for labels in ([], [(1, 0)], [(1, 1)]):
        model = fit_toxicity_model(docs_df, create_df(spark, labels, LABEL_SCHEMA))
        assert [row.predicted for row in score_toxicity(docs_df, model).collect()] == [
            0,
            0,
        ]


def test_held_out_recall_per_class(spark, data_dir):
    folder = data_dir / "sf0.1"
    true_labels = dict(corpora.read_rows(folder, "labels", "doc_id", "toxic"))
    held_out = document_toxicity(spark, str(folder)).filter("held_out").collect()
    for label, min_recall in ((0, 0.99), (1, 0.9)):
        predicted = [
            row.predicted for row in held_out if true_labels.get(row.doc_id) == label
        ]
        assert predicted.count(label) >= min_recall * len(predicted) > 0
