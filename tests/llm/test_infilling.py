"""Test that byte-level fill-in-the-middle matches string slicing and round-trips losslessly."""

import hashlib
import random
import re

import pytest

from depotlens.llm import infilling, queries
from tests.llm.corpora import documents, with_conflicting_columns, with_edge_case_rows
from tests.support import assert_matches_sql_definition, assert_rows_equal, create_df

ADDED_COLUMNS = [
    "output",
    "form",
    "n_tokens",
    "prefix_chars",
    "middle_chars",
    "restored",
]
RNG = random.Random(3)
# Synthetic fragments: partial sentinels, unusual whitespace and 1- to 4-byte UTF-8 characters.
TEXT_FRAGMENTS = [
    "<",
    "P>",
    "<S",
    ">",
    "M",
    " ",
    " ",
    "\n",
    "\t\r",
    "\xa0",
    "é",
    "語",
    "😀",
    "\x00",
    "ab",
]
TEXTS = ["".join(RNG.choices(TEXT_FRAGMENTS, k=RNG.randint(0, 25))) for _ in range(600)]
ROWS = [
    *with_edge_case_rows([*TEXTS, "a <P> b", "<S>", "x<M>", "last one "]),
    (-7, "a negative id"),
]


def expected_fim_row(doc_id, text, seed, fim_percent, spm_percent, sentinels):
    text = text or ""
    tokens = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    hashes = [int(digest[offset : offset + 8], 16) for offset in range(0, 32, 8)]
    if (
        doc_id is None
        or not text
        or any(s in text for s in sentinels)
        or hashes[2] % 100 >= fim_percent
    ):
        return text, "plain", len(tokens), None, None, text
    start, end = sorted(value % (len(tokens) + 1) for value in hashes[:2])
    parts = [
        "".join(part) for part in (tokens[:start], tokens[start:end], tokens[end:])
    ]
    segments = {
        letter: sentinel + part
        for letter, sentinel, part in zip("pms", sentinels, parts)
    }
    form = "spm" if hashes[3] % 100 < spm_percent else "psm"
    return (
        "".join(map(segments.get, form)),
        form,
        len(tokens),
        len(parts[0]),
        len(parts[1]),
        text,
    )


@pytest.mark.parametrize(
    ("window", "settings"),
    [
        (infilling.WINDOW_BYTES, (42, 50, 80, infilling.SENTINELS)),
        (997, (1, 100, 50, ("<|prefix|>", "«m»", "[S]"))),
    ],
)
def test_examples_match_reference_and_round_trip(spark, monkeypatch, window, settings):
    monkeypatch.setattr(infilling, "WINDOW_BYTES", window)
    df = with_conflicting_columns(documents(spark, ROWS), *ADDED_COLUMNS)
    examples = infilling.fill_in_middle(df, *settings).drop("text")
    restored = infilling.restore_texts(examples, settings[-1])
    assert restored.columns == ["doc_id", *ADDED_COLUMNS]
    assert_rows_equal(
        restored,
        [(doc_id, *expected_fim_row(doc_id, text, *settings)) for doc_id, text in ROWS],
    )


def test_restore_handles_malformed_and_null_outputs(spark):
    rows = [
        ("<P>a<S>c<M>b", "psm", "abc"),
        ("<P>a<S>c", "psm", None),
        ("<S><P><M>", "spm", ""),
        ("<P>a<S>c<M>b", None, "<P>a<S>c<M>b"),
        (None, "plain", ""),
        (None, "spm", None),
    ]
    examples = create_df(spark, [row[:2] for row in rows], "output string, form string")
    assert_rows_equal(infilling.restore_texts(examples), rows)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_and_null_input(spark, rows):
    restored = infilling.restore_texts(infilling.fill_in_middle(documents(spark, rows)))
    assert_rows_equal(
        restored, [(*row, "", "plain", 0, None, None, "") for row in rows]
    )


@pytest.mark.parametrize(
    "sentinels", [("<P>", "<P>", "<S>"), ("ab", "bc", "d"), ("@@", "m", "s")]
)
def test_rejects_overlapping_sentinels(spark, sentinels):
    with pytest.raises(ValueError, match="overlap"):
        infilling.fill_in_middle(documents(spark, []), sentinels=sentinels)


def test_report_matches_sql_definition_without_shuffle(spark, data_dir):
    report = queries.infilling_examples(spark, str(data_dir / "sf0.01"))
    assert_matches_sql_definition(report, data_dir / "sf0.01", "infilling_examples")
    assert "Exchange" not in report._jdf.queryExecution().executedPlan().toString()
