import random

import pytest

from depotlens.llm.licenses import (
    DEFAULT_TEMPLATES,
    Template,
    scan_licenses,
    compute_word_idf,
)
from depotlens.llm.queries import document_licenses
from tests.llm import corpora
from tests.llm.corpora import documents
from tests.support import assert_rows_equal


def matches(text):
    words = corpora.tokenize_lowercase(text)
    hits = []
    for template_index, template in enumerate(DEFAULT_TEMPLATES):
        keywords = [
            (position, template.words[position]) for position in template.key_positions
        ]
        starts = [
            i - keywords[0][0] for i, word in enumerate(words) if word == keywords[0][1]
        ]
        hits += [
            (start, template_index)
            for start in starts
            if all(
                words[start + position :][:1] == [word] for position, word in keywords
            )
        ]
    return len(words), sorted(hits)


def test_scan_matches_brute_force_search(spark):
    # Synthetic notices: concatenated templates with some words dropped at random.
    rng, texts = random.Random(1), []
    for _ in range(60):
        words = " ".join(t.wording for t in rng.choices(DEFAULT_TEMPLATES, k=4)).split()
        texts.append(
            rng.choice(" \n-").join(word for word in words if rng.random() > 0.1)
        )
    rows = corpora.with_edge_case_rows(texts)
    df = corpora.with_conflicting_columns(
        documents(spark, rows), "licenses", "n_words", "word"
    )
    actual = [
        (
            row.doc_id,
            row.n_words,
            [(match.start, match.template) for match in row.licenses],
        )
        for row in scan_licenses(df).collect()
    ]
    assert_rows_equal(actual, [(doc_id, *matches(text)) for doc_id, text in rows])
    assert not scan_licenses(documents(spark, [])).collect()


def test_mismatched_words_lower_score_by_idf_weight(spark):
    templates = [Template("own", "the gracious {open wombat} terms")]
    texts = [
        "The gracious open wombat terms",
        "the x open wombat terms",
        "the open x wombat",
    ]
    df = documents(spark, enumerate([*texts, "the"]))
    idf = compute_word_idf(df, templates)
    assert idf["gracious"] > idf["terms"] > idf["the"]
    scores = [
        [m.score for m in row.licenses]
        for row in scan_licenses(df, templates).collect()
    ]
    partial_score = pytest.approx(1 - idf["gracious"] / sum(idf.values()))
    assert scores == [[1], [partial_score], [], []]


def test_report_runs_without_python_udfs_or_shuffles(spark, tmp_path):
    texts = [
        None,
        "CC BY-NC; é under the\nMIT License. All rights reserved. cc_by_nc",
        "cc by ncé",
    ]
    rows = [(n, text, None, None, None) for n, text in enumerate(texts)]
    report = document_licenses(spark, corpora.write_corpus(tmp_path, documents=rows))
    assert_rows_equal(
        report,
        [
            (0, 0, 0, None, None, "", "", 0.0),
            (1, 14, 3, 0, 11, "cc-by-nc,mit", "all-rights-reserved,cc-by-nc,mit", 1.0),
            (2, 3, 0, None, None, "", "", 0.0),
        ],
    )
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan
