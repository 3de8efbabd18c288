import math
import random

import numpy as np
import pyarrow as pa
import pytest

from depotlens.llm import language
from depotlens.llm.language import Landmarks, fit_language_model, identify_language
from depotlens.llm.queries import document_languages
from tests.llm import corpora
from tests.llm.corpora import SYLLABLES, documents, generate_text
from tests.support import create_df

SCHEMA = "doc_id bigint, text string, lang string"


def extract_byte_ngrams(text):
    data = corpora.lowercase_ascii(text).encode()
    return {(data + b"   ")[i : i + n] for i in range(len(data)) for n in (1, 2, 3, 4)}


def kernel(text, other):
    ngrams = extract_byte_ngrams(text)
    other_ngrams = extract_byte_ngrams(other)
    return len(ngrams & other_ngrams) / math.sqrt(len(ngrams) * len(other_ngrams) or 1)


@pytest.mark.parametrize("window", [language.WINDOW_BYTES, 1, 6])
def test_kernel_counts_shared_ngrams(monkeypatch, window):
    monkeypatch.setattr(language, "WINDOW_BYTES", window)
    landmarks = ["banana Band", "ёлка и ель"]
    texts = ["A ban", "", "ель", "banana band"]
    actual = Landmarks.of(*language._build_ngram_lists(pa.array(landmarks))).kernel(
        pa.array(texts)
    )
    assert np.allclose(
        actual, [[kernel(text, landmark) for landmark in landmarks] for text in texts]
    )


def test_ngram_extraction_memory_is_bounded_for_long_text(monkeypatch):
    monkeypatch.setattr(language, "WINDOW_BYTES", 1 << 14)
    texts = pa.array(corpora.EDGE_CASE_TEXTS[-1:])
    assert (
        corpora.measure_peak_bytes(lambda: language._extract_ngrams(texts))
        < 3 * texts.nbytes
    )


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    rng, languages = random.Random(2), list(SYLLABLES)
    train_rows = [
        (n, generate_text(rng, 1, lang), lang) for n, lang in enumerate(languages * 5)
    ]
    model = fit_language_model(
        create_df(spark, train_rows, SCHEMA), landmarks=15, ridge=0.3
    )
    gram = np.array(
        [[kernel(a, b) for _, b, _ in train_rows] for _, a, _ in train_rows]
    )
    targets = [[lang == other for other in languages] for _, _, lang in train_rows]
    dual_coef = np.linalg.solve(gram + 0.3 * np.eye(15), targets)

    vocabulary = [word for lang in languages for word in corpora.words(rng, 50, lang)]
    texts = [" ".join(rng.sample(vocabulary, 4)) for _ in range(40)]
    for row in identify_language(documents(spark, enumerate(texts)), model).collect():
        scores = (
            np.array([kernel(row.text, text) for _, text, _ in train_rows]) @ dual_coef
        )
        assert row.lang_pred == languages[scores.argmax()]
        assert row.score == pytest.approx(scores.max() / scores.clip(0).sum(), abs=1e-3)


def test_language_ties_are_broken_alphabetically(spark):
    model = fit_language_model(
        create_df(spark, [(1, "zzz", "b"), (2, "yyy", "a")], SCHEMA)
    )
    (row,) = identify_language(documents(spark, [(1, "q")]), model).collect()
    assert (row.lang_pred, row.score) == ("a", 0.5)


def test_training_sample_covers_every_language(spark):
    rare_rows = [(n, chr(0x4E00 + n) * 3, f"l{n}") for n in range(600)]
    df = create_df(
        spark, [*rare_rows, *((n, "common", "big") for n in range(600, 3000))], SCHEMA
    )
    model = fit_language_model(df, max_rows=601)
    assert len(model.languages) == 601
    assert not identify_language(df, model).filter("lang_pred <> lang").count()
    with pytest.raises(ValueError, match="too few for 601"):
        fit_language_model(df, max_rows=600)


def test_classifies_unseen_and_edge_case_texts(spark):
    rng = random.Random(1)
    languages = ["aa"] * 80 + ["bb", "cc"] * 6
    train_rows = [
        (n, generate_text(rng, 2, lang), lang) for n, lang in enumerate(languages)
    ]
    train_rows += [
        train_rows[0],
        (200, None, "dd"),
        (201, "12", "dd"),
        (202, "ko", None),
        (None, "a", "ee"),
    ]
    model = fit_language_model(
        create_df(spark, train_rows, SCHEMA), max_rows=40, landmarks=12
    )
    assert model.languages == list(SYLLABLES)

    labels = list(SYLLABLES) * 20
    rows = corpora.with_edge_case_rows(
        [" ".join(corpora.words(rng, 5, lang)) for lang in labels]
    )
    df = corpora.with_conflicting_columns(
        documents(spark, [*rows, (99, "12 + 3 😀")]), "score"
    )
    predictions = identify_language(df, model).collect()
    assert [row.lang_pred for row in predictions[:63]] == [*labels, "und", "und", "und"]
    assert (predictions[-1].lang_pred, predictions[-1].score) == ("und", 0)
    assert len(predictions) == len(rows) + 1 and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert not identify_language(documents(spark, []), model).collect()


def test_model_without_training_data_predicts_undetermined(spark):
    model = fit_language_model(create_df(spark, [], SCHEMA))
    (row,) = identify_language(documents(spark, [(1, "some words")]), model).collect()
    assert (row.lang_pred, row.score) == ("und", 0)


def test_held_out_accuracy(spark, data_dir):
    sf_dir = data_dir / "sf0.01"
    labels = dict(corpora.read_rows(sf_dir, "documents", "doc_id", "lang"))
    held_out = document_languages(spark, str(sf_dir)).filter("held_out").collect()
    assert len(held_out) > len(labels) / 4
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) >= 0.98 * len(
        held_out
    )
