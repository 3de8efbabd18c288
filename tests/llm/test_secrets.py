"""Tests for secret detection and redaction. All credentials in this file are fake."""

import hashlib
import random
import re

import pytest

from depotlens.llm.kernels.automaton import Automaton
from depotlens.llm.queries import document_secrets
from depotlens.llm.secrets import DEFAULT_RULES, find_secrets, redact_secrets
from tests.llm import corpora
from tests.llm.corpora import documents
from tests.support import assert_rows_equal

PATTERNS = [
    "a(b|c)*d",
    "(?i:ab){2,3}",
    "[^a]c?b+",
    "(a|bc){2,}",
    r"(|c)\x61{2}",
    "(a*b){0,2}c",
]
FRAGMENTS = [
    *"token Token PASSWD password api_key ApiKey secret AKIA ghp_ xoxb- eyJ .eyJ . abc".split(),
    *[
        "=",
        "=",
        ":",
        " ",
        " ",
        '"',
        "'",
        "é😀",
        "\n",
        "0123456789ab",
        "ABCDEFGH",
        "Bearer ",
    ],
]


def find_spans_by_backtracking(text):
    spans = [
        (match.start(), rule_index, rule.kind, match.start("secret"), match.end())
        for rule_index, rule in enumerate(DEFAULT_RULES)
        for match in re.finditer(
            f"{rule.context}(?P<secret>{rule.secret})", text or "", re.ASCII
        )
        if len(match["secret"]) >= rule.min_length
    ]
    return [(kind, start, *rest) for start, _, kind, *rest in sorted(spans)]


def test_automata_match_backtracking_regex():
    data = "".join(random.Random(1).choices("aabbcdAB", k=1500)).encode()
    data += b"a" + b"bc" * 900 + b"d"
    regexes = [re.compile(pattern.encode()) for pattern in PATTERNS]
    reverse_dfa = Automaton.compile(PATTERNS, finds_starts=True)
    forward_dfa = Automaton.compile(PATTERNS)
    starts = reverse_dfa.accepts[reverse_dfa.states(data[::-1])[::-1]]
    for i, actual in enumerate(starts.tolist()):
        assert actual == [bool(pattern.match(data, i)) for pattern in regexes]
    for i in range(300):
        match_ends = [
            [end for end in range(i, i + 40) if p.fullmatch(data, i, end)]
            for p in regexes
        ]
        assert forward_dfa.longest_matches(data, i) == [
            max(ends, default=i) for ends in match_ends
        ]


def test_automata_are_minimal():
    assert len(Automaton.compile(["(a|b)*abb"]).table) == 5
    assert len(Automaton.compile(["ax|bx|cx"]).table) == 4


@pytest.mark.parametrize(
    "pattern", ["^a", "a$", "(a", "a)", "a*?", r"(a)\1", "(?=a)", r"\bx", "é"]
)
def test_rejects_invalid_or_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        Automaton.compile([pattern])


def test_spans_match_backtracking_regex(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choices(FRAGMENTS, k=80)) for _ in range(400)]
    texts += [
        "token=token: abcdefg",
        "token=",
        "abcdefgh",
        "toKen=abcdefgh",
        "f" * 70_000,
    ]
    texts += [
        "a" * 23,
        "a" * 24,
        "AKIA" + "A" * 15,
        "AKIA" + "A" * 16,
        "ghp_" + "Zz9" * 12,
    ]
    rows = corpora.with_edge_case_rows(texts)
    result = find_secrets(
        corpora.with_conflicting_columns(documents(spark, rows), "secrets")
    )
    assert_rows_equal(
        [(row.doc_id, list(map(tuple, row.secrets))) for row in result.collect()],
        [(doc_id, find_spans_by_backtracking(text)) for doc_id, text in rows],
    )
    assert not find_secrets(documents(spark, [])).collect()


def test_redaction_preserves_context_and_clean_text(spark):
    texts = [
        f'é token = "{"ab12" * 8}" and AKIA{"Q7" * 8}.',
        "f" * 30,
        "secret: short",
        None,
    ]
    texts += ["token=abcdef " * 50_000]
    redacted = redact_secrets(documents(spark, enumerate(texts)))
    expected = ['é token = "[REDACTED]" and [REDACTED].', "[REDACTED]", *texts[2:4]]
    expected += ["token=[REDACTED] " * 50_000]
    assert_rows_equal(redacted.select("doc_id", "text"), enumerate(expected))
    assert not find_secrets(redacted).filter("size(secrets) > 0").count()


def test_redaction_preserves_other_columns(spark):
    df = corpora.with_conflicting_columns(
        documents(spark, [(1, "plain")]), "_redacted", "found"
    )
    assert redact_secrets(df).collect() == [(1, "plain", "clash", "clash", [])]


def test_report_summarizes_secrets_per_document(spark, tmp_path):
    texts = [None, f"é secret={'a' * 24} ghp_{'Zz9' * 12}"]
    rows = [(n, text, None, None, None) for n, text in enumerate(texts)]
    generic_spans = "assign:2:33,hex:9:33"
    assert_rows_equal(
        document_secrets(spark, corpora.write_corpus(tmp_path, documents=rows)),
        [
            (0, 0, 0, 0, hashlib.sha256().hexdigest(), ""),
            (
                1,
                1,
                0,
                1,
                hashlib.sha256(generic_spans.encode()).hexdigest(),
                f"{generic_spans},github:34:74",
            ),
        ],
    )
