"""Small synthetic corpora and the edge-case rows that every operator must handle."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import create_arrow_table, create_df

SYLLABLES = {
    "aa": "ta ko mi ra su ne lo vi ka tu pe do".split(),
    "bb": "sch ün ber ge ach ei tz ung ver ö".split(),
    "cc": "жи ло ва ни ст ра ко ще ду мы".split(),
}
TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
    "benchmark": "item_id bigint, text string",
}


def words(rng: random.Random, count: int, language: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def generate_text(rng: random.Random, lines: int = 4, language: str = "aa") -> str:
    sentences = (
        " ".join(words(rng, rng.randint(20, 40), language)) for _ in range(lines)
    )
    return "\n".join(f"{sentence.capitalize()}." for sentence in sentences)


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = f"x{rng.randrange(10**6)}"
    return " ".join(tokens)


# Synthetic texts covering nulls, blanks, very long values and unusual whitespace.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "\n\nÄrger und İ K 😀 \x00 \x1c 12.5%\r\n",
    "x" * 150_000,
    "again " * 3000,
    generate_text(random.Random(0), lines=6500),
]


def with_edge_case_rows(
    texts: Sequence[str | None],
) -> list[tuple[int | None, str | None]]:
    """Return (id, text) rows plus edge-case texts, a duplicate row, a duplicate id and a null id."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[0], (1, texts[-1]), (None, texts[0])]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_df(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    return df.selectExpr("*", *(f"'clash' AS {name}" for name in names))


def write_corpus(folder: Path, **tables: Iterable[Sequence]) -> str:
    for name, schema in TABLE_SCHEMAS.items():
        table = create_arrow_table(
            tables.get(name, []), dict(map(str.split, schema.split(",")))
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def read_rows(folder: Path, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(folder / f"{name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]


def lowercase_ascii(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def tokenize_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_lowercase(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def windows(sequence: Sequence, width: int) -> list[tuple]:
    return list(zip(*(sequence[offset:] for offset in range(width))))


def measure_peak_bytes(func: Callable[[], object]) -> int:
    """Return the peak memory in bytes allocated by Python and NumPy while ``func`` runs."""
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
