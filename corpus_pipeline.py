"""Pipeline that turns raw documents into a shuffled, packed training mix.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. Every stage except the last returns only the document columns.
Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotlens.llm import contamination, mixing, near_duplicates, quality, secrets
from depotlens.llm.batches import save
from depotlens.llm.queries import line_model, read_table
from depotlens.runtime.files import Folder
from depotlens.runtime.scratch import scratch_scope
from depotlens.sinks.publish import compute_table_stats
from depotlens.sinks.snapshot import read_snapshot, write_table
from depotlens.sinks.versions import VersionLog

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
INPUT_TABLES = ("documents", "labels", "benchmark")
CHECKSUM_FILE = "_INPUTS"


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are too short, repetitive or mostly boilerplate.

    Null and empty texts are dropped. Each row, including duplicates, is evaluated independently on
    its full text. A document with a content ratio of exactly 0.5 is kept.
    """
    model = line_model(spark, docs, sf_dir)
    return quality.assess_quality(docs, model).filter("kept").select(DOCUMENT_COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping the lowest id in each cluster.

    Duplicate rows collapse to one, and ties on id are broken by text hash. Null and blank texts
    never match other documents. Long texts are compared on all shingles, without truncation.
    """
    return near_duplicates.drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item.

    Null and empty texts are kept. Each row, including duplicates, is checked on its own text
    regardless of id. A very long text is indexed in full as a separate segment.
    """
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    return contamination.drop_contaminated(docs.select(DOCUMENT_COLUMNS), benchmark_df)


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars`` for redacted texts.

    No rows are dropped, and rows without secrets (including null texts) are unchanged. Long texts
    are scanned in full, and overlapping secrets share one placeholder.
    """
    n_chars = F.when(F.size("secrets") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return (
        secrets.redact_secrets(docs)
        .withColumn("n_chars", n_chars)
        .select(DOCUMENT_COLUMNS)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix sources into blocks with round-robin weights 1, 2, 3, targeting the input word count.

    Returns ``Mix.blocks``. Null is treated as its own source, null texts contribute no words, and
    duplicate rows are counted each time. Long texts span as many blocks as needed.
    """
    return mixing.plan_mix(docs, mixing.assign_round_robin_weights(docs)).blocks()


STAGES = [
    ("quality_rules", keep_quality),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_credentials),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, saving each result to shared storage."""
    docs = read_table(spark, sf_dir)
    previous_result = None
    for _, stage in STAGES:
        with scratch_scope() as scope:
            stage_result = save(stage(spark, docs, sf_dir))
            docs = scope.keep(stage_result)
        if previous_result:
            previous_result.discard()
        previous_result = stage_result
    return docs


def _compute_input_checksums(spark: SparkSession, sf_dir: str) -> bytes:
    """Return input row counts and checksums, independent of row order and file layout."""
    existing_tables = (
        name
        for name in INPUT_TABLES
        if Folder(spark, sf_dir).contains(f"{name}.parquet")
    )
    stats = {
        name: compute_table_stats(read_table(spark, sf_dir, name)).first()
        for name in existing_tables
    }
    return "".join(
        f"{n} {row.row_count} {row.checksum}\n" for n, row in stats.items()
    ).encode()


def run_resumable(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Like ``run``, but write a durable checkpoint of each stage to ``<output>/<stage>``.

    Stages commit atomically, and an interrupted run resumes at the first uncommitted stage. Each
    ``output`` is therefore tied to one version of the input tables: it records their checksums,
    and a run on changed inputs raises ``ValueError``.
    """
    output_dir = Folder(spark, output)
    checksums = _compute_input_checksums(spark, sf_dir)
    if not output_dir.contains(CHECKSUM_FILE):
        output_dir.write(CHECKSUM_FILE, checksums)
    if output_dir.read(CHECKSUM_FILE) != checksums:
        raise ValueError(
            f"{output} holds results of other tables than those in {sf_dir}"
        )
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        if not VersionLog(spark, f"{output}/{name}").live():
            with scratch_scope():
                write_table(stage(spark, docs, sf_dir), name, output)
        docs = read_snapshot(spark, f"{output}/{name}")[name]
    return docs
