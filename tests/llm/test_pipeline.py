import random

import pytest

import corpus_pipeline
from depotlens.sinks.snapshot import read_snapshot
from tests.llm import corpora
from tests.llm.corpora import generate_text
from tests.support import assert_rows_equal, rows_of


def row(doc_id, text, source="web"):
    return doc_id, text, None, source, text and len(text)


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    """Return a corpus directory and the expected output rows of each of the first four stages."""
    rng = random.Random(1)
    clean = [
        row(n, generate_text(rng), ["web", "books", None][n % 3]) for n in range(12)
    ]
    clean += [row(12, corpora.EDGE_CASE_TEXTS[-1]), row(None, generate_text(rng))]
    benchmark_text = generate_text(rng, 1)
    prefix = generate_text(rng)
    # The password and the low-quality documents are synthetic test data.
    secret_row = row(20, f"{prefix} password=hunter2hunter2")
    contaminated = [row(21, f"{generate_text(rng)}\n{benchmark_text}")]
    duplicates = [
        clean[0],
        row(22, clean[1][1]),
        row(23, corpora.apply_random_edits(rng, clean[2][1], 1)),
    ]
    low_quality = [
        row(24, None),
        (25, "", "aa", "web", 0),
        row(26, " | ".join(corpora.words(rng, 90))),
    ]
    corpus_dir = corpora.write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=[*clean, secret_row, *contaminated, *duplicates, *low_quality],
        labels=[(0, 1, 0), (26, 0, 0), (24, 0, None)],
        benchmark=[(1, benchmark_text)],
    )
    return corpus_dir, [
        [*clean, secret_row, *contaminated, *duplicates],
        [*clean, secret_row, *contaminated],
        [*clean, secret_row],
        [*clean, row(20, f"{prefix} password=[REDACTED]")],
    ]


def test_each_stage_returns_expected_rows_and_ignores_extra_columns(
    spark, corpus, tmp_path
):
    corpus_dir, expected_by_stage = corpus
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    input_dtypes = docs.dtypes
    for (name, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        conflicting_df = corpora.with_conflicting_columns(
            docs, "kept", "secrets", "key", "n_words"
        )
        stage(spark, conflicting_df, corpus_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.dtypes == input_dtypes
        assert_rows_equal(docs, expected)
    conflicting_df = corpora.with_conflicting_columns(
        docs, "size", "order", "weight", "block", "shard"
    )
    mixes = (
        corpus_pipeline.mix_sources(spark, df, corpus_dir)
        for df in (docs, conflicting_df)
    )
    assert_rows_equal(*map(rows_of, mixes))


def test_downstream_stages_handle_unfiltered_null_and_blank_text(spark, tmp_path):
    rows = [
        (1, None, None, None, None),
        (2, "", "aa", "web", 0),
        (3, " ", None, "web", None),
    ]
    corpus_dir = corpora.write_corpus(
        tmp_path, documents=rows, benchmark=[(1, None), (2, "word")]
    )
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    for (_, stage), expected in zip(corpus_pipeline.STAGES, [[], rows, rows, rows, []]):
        assert_rows_equal(stage(spark, docs, corpus_dir), expected)


def test_mix_contains_only_documents_that_pass_filters(spark, corpus):
    corpus_dir, expected_by_stage = corpus
    blocks = corpus_pipeline.run(spark, corpus_dir).collect()
    words = [word for _, text, *_ in expected_by_stage[-1] for word in text.split()]
    assert sum(block.n_words for block in blocks) == pytest.approx(len(words), abs=2)
    assert {word for block in blocks for word in block.text.split()} <= set(words)
    assert {n for block in blocks for n in block.doc_ids} <= {
        row[0] for row in expected_by_stage[-1]
    }


def test_run_resumes_from_failed_stage(spark, corpus, tmp_path, monkeypatch):
    corpus_dir, calls = corpus[0], []

    def redact(*args):
        calls.append("redact")
        return corpus_pipeline.redact_credentials(*args)

    def fail_once(spark, docs, sf_dir):
        calls.append("copy")
        return (
            docs.selectExpr("string(raise_error('stop')) AS text")
            if len(calls) == 2
            else docs
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("redact", redact), ("copy", fail_once)]
    )
    with pytest.raises(Exception, match="stop"):
        corpus_pipeline.run_resumable(spark, corpus_dir, str(tmp_path))
    result = corpus_pipeline.run_resumable(spark, corpus_dir, str(tmp_path))
    assert calls == ["redact", "copy", "copy"]
    assert result.filter("contains(text, '[REDACTED]')").count() == 1
    assert_rows_equal(
        result, read_snapshot(spark, f"{tmp_path}/redact")["redact"].collect()
    )


def test_resume_fails_when_input_has_changed(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("copy", lambda spark, docs, sf_dir: docs)]
    )
    corpus_dir = corpora.write_corpus(tmp_path, documents=[row(1, "old")])
    assert_rows_equal(
        corpus_pipeline.run_resumable(spark, corpus_dir, f"{corpus_dir}/out"),
        [row(1, "old")],
    )
    corpora.write_corpus(tmp_path, documents=[row(1, "new")])
    with pytest.raises(ValueError, match="other tables"):
        corpus_pipeline.run_resumable(spark, corpus_dir, f"{corpus_dir}/out")


def test_empty_corpus_produces_empty_mix(spark, tmp_path):
    assert_rows_equal(corpus_pipeline.run(spark, corpora.write_corpus(tmp_path)), [])
