"""Reports that run each operator with its production settings on a folder of tables.

The folder contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic), ``benchmark`` (item_id, text), ``embeddings`` (vec_id, embedding) and ``pages``
(page_id, url, html) as ``<name>.parquet``. Each report has one row per document, vector or page.
Long lists and texts are reported as SHA-256 digests so that runs are easy to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotlens.llm import (
    clustering,
    contamination,
    infilling,
    language,
    licenses,
    mixing,
    near_duplicates,
    quality,
    secrets,
    substrings,
    token_counts,
    toxicity,
    warc,
)
from depotlens.llm.batches import save
from depotlens.runtime.files import Folder
from depotlens.runtime.scratch import scratch_folder


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_labels(spark: SparkSession, folder: str, column: str) -> DataFrame:
    """Read one column of the labels table as (doc_id, label)."""
    return read_table(spark, folder, "labels").select(
        "doc_id", F.col(column).alias("label")
    )


def line_model(
    spark: SparkSession, documents: DataFrame, folder: str
) -> quality.LineModel:
    """Train the line model on the folder's quality labels, or return the prior if there are none."""
    if not Folder(spark, folder).contains("labels.parquet"):
        return quality.PRIOR_MODEL
    return quality.fit_line_model(documents, read_labels(spark, folder, "quality"))


def _in_fold(fold: int, n_folds: int) -> Column:
    return (
        (F.crc32(F.col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def _listed(values: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(values)), ",")


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's counts, content share and filter flags using the folder's line model."""
    documents = read_table(spark, folder)
    model = line_model(spark, documents, folder)
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return quality.assess_quality(documents, model).select(
        "doc_id", *count_columns, "base_failed", "kept", "content_share"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    documents = read_table(spark, folder)
    held_out = _in_fold(1, 3)
    model = language.fit_language_model(documents.filter(~held_out))
    predictions = language.identify_language(documents, model)
    return predictions.select("doc_id", held_out, "lang_pred", "score")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Report the licences detected in each document. Base columns cover only plain mentions."""
    matches = F.col("licenses")
    mentions = F.filter(
        matches, lambda match: match["template"] < len(licenses.MENTION_TEMPLATES)
    )
    return licenses.scan_licenses(read_table(spark, folder)).select(
        "doc_id",
        "n_words",
        F.size(mentions).cast("long").alias("n_base"),
        F.array_min(mentions["start"]).cast("long").alias("first_word"),
        F.array_max(mentions["start"]).cast("long").alias("last_word"),
        _listed(mentions["label"]).alias("base_labels"),
        _listed(matches["label"]).alias("labels"),
        F.coalesce(F.array_max(matches["score"]), F.lit(0.0)).alias("score"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's 10-gram overlap with the benchmark as matched words and items.

    ``n_near_items`` counts additional items that match with up to two inserted words.
    """
    index = contamination.build_phrase_index(read_table(spark, folder))
    results = contamination.search_phrase_index(
        index, read_table(spark, folder, "benchmark"), slop=2
    )
    exact_item_ids = F.array_distinct(F.expr("filter(matches, m -> m.exact).item_id"))
    return results.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(exact_item_ids).cast("long").alias("n_items"),
        F.sha2(_listed(exact_item_ids), 256).alias("items_sha256"),
        F.expr("n_hit > 0 AS contaminated"),
        F.size(F.array_except("matches.item_id", exact_item_ids))
        .cast("long")
        .alias("n_near_items"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using an 80% similarity threshold on two-word shingles."""
    return near_duplicates.group_near_duplicates(
        read_table(spark, folder), shingle_words=2
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Report the secret spans in each document. Counts and digest cover only the generic rules."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    generic_kinds = [rule.kind for rule in secrets.GENERIC_RULES]
    return secrets.find_secrets(read_table(spark, folder)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report the words each document contributes to a mix with round-robin source weights 1, 2, 3."""
    documents = read_table(spark, folder)
    return mixing.plan_mix(
        documents, mixing.assign_round_robin_weights(documents)
    ).usage()


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the labels from training."""
    documents = read_table(spark, folder)
    held_out = _in_fold(0, 5)
    labels = read_labels(spark, folder, "toxic").filter(~held_out)
    scored = toxicity.score_toxicity(
        documents, toxicity.fit_toxicity_model(documents, labels)
    )
    return scored.select("doc_id", held_out, "score", "predicted")


def document_tokens(
    spark: SparkSession, folder: str, model_file: str | None = None
) -> DataFrame:
    """Report each document's word count, unigram token count and log probability."""
    model = token_counts.UnigramModel.of(
        token_counts.read_piece_probabilities(model_file)
    )
    counts = token_counts.count_tokens(read_table(spark, folder), model)
    return counts.select("doc_id", "n_words", "n_tokens", "log_probability")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 13-grams seen in earlier documents; report word counts and the remaining text's digest."""
    deduplicated = substrings.remove_repeated_passages(read_table(spark, folder))
    return deduplicated.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept_text, 256) AS kept_sha256"
    )


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign 64-dimensional vectors to eight clusters using ten iterations of integer k-means."""
    vectors = read_table(spark, folder, "embeddings")
    centroids = clustering.fit_centroids(
        vectors, dimensions=64, k=8, iterations=10, seed=3
    )
    assignments = clustering.assign_clusters(vectors, centroids)
    assignments = save(assignments.select("vec_id", "cluster", "distance")).rows
    clusters = clustering.describe_clusters(assignments, centroids)
    clusters = clusters.withColumn("centroid_sha256", F.sha2("centroid", 256))
    return assignments.join(F.broadcast(clusters), "cluster").select(
        *assignments.columns, "cluster_inertia", "inertia", "centroid_sha256"
    )


def archived_pages(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives in ``output`` and read back each page's capture.

    For a revisit record, ``refers_to`` is the page whose response contains the payload.
    ``digest_verified`` is true if that payload matches the digest declared in the page's own record.
    """
    output = output or scratch_folder(spark, "archives").path
    warc.write_archives(read_table(spark, folder, "pages"), output)
    unused_columns = ("payload", "http_head", "archive", "position", "date")
    captures = warc.assemble_captures(
        warc.read_records(spark, output, without=unused_columns)
    ).select(
        "response",
        warc.metadata_field("page-id").cast("long").alias("page_id"),
        F.get("requests.target_uri", 0).alias("requested_uri"),
    )
    digest = "original.response.payload_sha256"
    return warc.resolve_revisits(captures).selectExpr(
        "page_id",
        "original.response.payload_bytes",
        f"{digest} AS payload_digest",
        "response.record_type",
        "IF(response.record_type = 'revisit', original.page_id, NULL) AS refers_to",
        "requested_uri",
        f"response.declared_digest = 'sha256:' || {digest} AS digest_verified",
    )


def infilling_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's fill-in-the-middle split, with digests of the output and restored text."""
    examples = infilling.fill_in_middle(read_table(spark, folder), seed=42)
    return infilling.restore_texts(examples).selectExpr(
        "doc_id",
        "n_tokens AS n",
        "form",
        "prefix_chars",
        "middle_chars",
        "sha2(output, 256) AS output_sha256",
        "sha2(restored, 256) AS restored_sha256",
    )
