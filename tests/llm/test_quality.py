import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from depotlens.llm import quality
from depotlens.llm.kernels.chains import chain_steps, forward_backward, viterbi
from depotlens.llm.quality import (
    PRIOR_MODEL,
    assess_quality,
    fit_line_model,
    label_lines,
)
from depotlens.llm.queries import line_quality
from tests.llm import corpora
from tests.llm.corpora import documents, generate_text, tokenize_whitespace, windows
from tests.support import assert_rows_equal, create_df

COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def expected_quality_counts(doc_id, text):
    words = tokenize_whitespace(text)
    lines = [line for line in (text or "").split("\n") if tokenize_whitespace(line)]
    counts = Counter(windows(words, 3))
    repeated = {
        i + n
        for i, w in enumerate(windows(words, 3))
        if counts[w] > 1
        for n in range(3)
    }
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 50 or 2 * len(repeated) > len(words),
    )


def line_features(text):
    """Yield (line number, non-whitespace character count, features) for each non-blank line."""
    trigrams = windows(tokenize_whitespace(text), 3)
    counts = Counter(trigrams)
    repeated = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    seen_lines, word_offset = set(), 0
    for line_number, line in enumerate((text or "").split("\n")):
        if not (words := tokenize_whitespace(line)):
            continue
        chars, positions = "".join(words), range(word_offset, word_offset + len(words))
        patterns = (
            "[#*$%&|<>]",
            "!",
            "[A-Z]",
            "[0-9]",
            "[^#*$%&|<>!A-Za-z0-9\x80-\U0010ffff]",
        )
        symbols, exclamations, *other_counts = (
            len(re.findall(pattern, chars)) for pattern in patterns
        )
        features = [
            1,
            math.log(len(words), 30),
            chars[-1] in ".?\"')" or not chars[-1].isascii(),
            2 * symbols / (len(words) + 1),
            exclamations / (len(words) + 1),
            *(count / (len(chars) + 4) for count in other_counts),
            sum(a == b for a, b in windows(words, 2)) / len(words),
            len(repeated.intersection(positions)) / len(words),
            line in seen_lines,
            bool(re.search(quality.NOTICE, line)) * 12 / len(words),
        ]
        yield line_number, len(chars), [min(feature, 1) for feature in features]
        seen_lines.add(line)
        word_offset += len(words)


def brute_force_line_labels(doc_id, text):
    lines = list(line_features(text))
    scores = [np.dot(features, PRIOR_MODEL.weights) for _, _, features in lines]

    def score_labels(labels):
        transition_score = sum(
            PRIOR_MODEL.transition[pair] for pair in windows(labels, 2)
        )
        return transition_score + sum(itertools.compress(scores, labels))

    best_labels = max(itertools.product((0, 1), repeat=len(lines)), key=score_labels)
    boilerplate = list(itertools.compress(lines, best_labels))
    total_chars = sum(line[1] for line in lines)
    content_share = (total_chars - sum(line[1] for line in boilerplate)) / max(
        total_chars, 1
    )
    return (
        doc_id,
        [line[0] for line in boilerplate],
        content_share,
        content_share >= 0.5 and not expected_quality_counts(0, text)[-1],
    )


def generate_mixed_pages(count):
    """Generate synthetic pages that mix prose, boilerplate and noise."""
    rng = random.Random(4)
    lines = [
        "Home | News | Shop",
        "",
        " ",
        "© 2020 All Rights Reserved",
        "BUY NOW!!!",
        "12 34 56",
    ]
    lines += [
        "go go go go",
        "Part 2 of 9",
        "(see also: x, y; z)",
        "schön grün ö",
        "a b c d " * 9,
    ]
    lines += [
        " | ".join(corpora.words(rng, 40)),
        *(generate_text(rng, 1) for _ in range(12)),
    ]
    return ["\n".join(rng.choices(lines, k=rng.randrange(10))) for _ in range(count)]


def test_quality_labels_match_brute_force(spark):
    rows = list(enumerate([*generate_mixed_pages(150), *corpora.EDGE_CASE_TEXTS[:-1]]))
    expected = [brute_force_line_labels(*row) for row in rows]
    assert (
        len(
            {
                (row[-1], expected_quality_counts(*doc)[-1])
                for row, doc in zip(expected, rows)
            }
        )
        == 3
    )
    result = assess_quality(documents(spark, rows))
    assert_rows_equal(
        result.select("doc_id", "boilerplate_lines", "content_share", "kept"), expected
    )


def test_tied_lines_are_labelled_as_content(spark):
    zero_model = quality.LineModel(0 * PRIOR_MODEL.weights, 0 * PRIOR_MODEL.transition)
    (row,) = label_lines(
        documents(spark, [(1, "Home | Shop\nSome words.")]), zero_model
    ).collect()
    assert (row.boilerplate_lines, row.content_share) == ([], 1)


@pytest.mark.parametrize("window", [1, 7, 500])
def test_features_are_independent_of_window_size(monkeypatch, window):
    texts = generate_mixed_pages(25)
    monkeypatch.setattr(quality, "WINDOW_BYTES", window)
    monkeypatch.setattr(quality, "WINDOW_LINES", window)
    actual = np.concatenate(
        list(quality._iter_feature_batches(quality._measure_lines(pa.array(texts))[0]))
    )
    assert np.allclose(
        actual, [line[2] for text in texts for line in line_features(text)]
    )


def test_line_measurement_memory_is_bounded_for_long_text(monkeypatch):
    monkeypatch.setattr(quality, "WINDOW_BYTES", 1 << 14)
    texts = pa.array(corpora.EDGE_CASE_TEXTS[-1:])
    assert (
        corpora.measure_peak_bytes(lambda: quality._measure_lines(texts))
        < 8 * texts.nbytes
    )


def test_chain_inference_matches_path_enumeration():
    rng = np.random.default_rng(1)
    bounds = np.array([0, 4, 4, 5, 11])
    scores = rng.normal(size=(11, 2))
    transition = rng.normal(size=(2, 2))
    states = viterbi(scores, transition, chain_steps(bounds))
    marginals, transition_counts = forward_backward(
        np.exp(scores), transition, chain_steps(bounds)
    )
    for start, end in itertools.pairwise(np.unique(bounds)):
        paths = np.array(list(itertools.product((0, 1), repeat=end - start)))
        emission_scores = scores[np.arange(start, end), paths].sum(axis=1)
        weights = np.exp(
            emission_scores + transition[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        weights /= weights.sum()
        assert list(states[start:end]) == list(paths[weights.argmax()])
        assert marginals[start:end, 1] == pytest.approx(weights @ paths)
        np.subtract.at(
            transition_counts, (paths[:, :-1], paths[:, 1:]), weights[:, None]
        )
    assert transition_counts == pytest.approx(0, abs=1e-9)


def test_counts_match_python_reference_on_edge_cases(spark):
    words = [f"w{n}" for n in range(60)]
    rows = corpora.with_edge_case_rows(
        [
            "a b c\n\n\na b c\n \n \n<a|b> é#\na b c\r\na b c",
            " ".join(words[:49]),
            " ".join(words[:50]),
            " ".join(words + words[:20]),
            " ".join(words + words[:21]),
        ]
    )
    df = corpora.with_conflicting_columns(
        documents(spark, rows), "n_words", "KEPT", "note"
    )
    result = assess_quality(df)
    assert_rows_equal(
        result.select(*COUNT_COLUMNS, "base_failed"),
        [expected_quality_counts(*row) for row in rows],
    )
    assert not result.filter("(base_failed AND kept) OR note <> 'clash'").count()
    assert not assess_quality(documents(spark, [])).collect()


def test_ambiguous_line_takes_label_of_adjacent_lines(spark):
    # The boilerplate is synthetic test data.
    rng, ambiguous = random.Random(1), "Part 12 of 20"
    menu = "Home | News | About | Shop\n{}\nPrivacy policy | Sign in"
    texts = [
        f"{generate_text(rng, 1)}\n{ambiguous}\n{generate_text(rng, 1)}",
        menu.format(ambiguous),
    ]
    texts.append(f"{generate_text(rng)}\n\n{texts[1]}")
    prose_row, menu_row, mixed_row = label_lines(
        documents(spark, enumerate(texts))
    ).collect()
    assert (prose_row.boilerplate_lines, prose_row.content_share) == ([], 1)
    assert (menu_row.boilerplate_lines, menu_row.content_share) == ([0, 1, 2], 0)
    assert (
        mixed_row.boilerplate_lines == [5, 6, 7] and 0.8 < mixed_row.content_share < 1
    )


@pytest.mark.parametrize("lines", [4, 230])
def test_trained_model_rejects_low_quality_text_accepted_by_prior(spark, lines):
    # Synthetic low-quality text: prose with a number inserted after every third word.
    rng = random.Random(2)
    texts = [generate_text(rng, lines) for _ in range(200)]
    texts[::2] = [
        " ".join(
            word if i % 3 else f"{word} 2024" for i, word in enumerate(text.split(" "))
        )
        for text in texts[::2]
    ]
    df = documents(spark, enumerate(texts))
    label_rows = [*((n, n % 2) for n in range(150)), (3, None), (None, 0), (999, 0)]
    labels = create_df(spark, label_rows, "doc_id bigint, label bigint")
    assert all(row.kept for row in assess_quality(df).collect())
    predictions = assess_quality(df.filter("doc_id >= 150"), fit_line_model(df, labels))
    assert all(row.kept == row.doc_id % 2 for row in predictions.collect())
    assert fit_line_model(df, labels.limit(0)) is PRIOR_MODEL


def test_report_matches_sample_labels(spark, data_dir):
    sf_dir = data_dir / "sf0.01"
    report = line_quality(spark, str(sf_dir)).collect()
    rows = corpora.read_rows(sf_dir, "documents", "doc_id", "text")
    assert_rows_equal(
        [row[:7] for row in report], [expected_quality_counts(*row) for row in rows]
    )
    labels = dict(corpora.read_rows(sf_dir, "labels", "doc_id", "quality"))
    predictions = [
        row for row in report if row.doc_id in labels and not row.base_failed
    ]
    assert sum(row.kept == labels[row.doc_id] for row in predictions) >= 0.99 * len(
        predictions
    )
