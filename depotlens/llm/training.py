"""Bounded training samples, and the optimiser that the models are fitted with."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotlens.llm.batches import select_id_and_text, save
from depotlens.runtime.scratch import Stored

# Gradients are exact and shrink fast, so the optimiser keeps both of their moments only briefly.
MOMENT_DECAY = 0.9
# A sample's features are fetched, a slice at a time, if they take up no more than this.
FETCHED_BYTES = 128 << 20
SLICE_BYTES = 16 << 20
# A larger sample is summed by at most this many tasks, each of which returns one set of sums.
AGGREGATION_TASKS = 32

Arrays = list[np.ndarray]


def training_sample(
    documents: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """(doc_id, label, draw, text) for at most ``max_rows`` rows of ``labels`` (doc_id, label).

    Every label gets a row, and it is an error if ``max_rows`` is too small for that. The labels get
    equal shares as far as their rows reach, and so does any leading part in the order of ``draw``.
    The choice depends on the ids alone. Null labels, null ids and labels of absent documents are
    left out; repeated rows count once.
    """
    labels = labels.select(
        F.col("doc_id").cast("long").alias("doc_id"), "label"
    ).dropna()
    lot = F.shiftrightunsigned(F.xxhash64("doc_id"), 11).cast("double")
    classes = labels.groupBy("label").agg(F.count("*"), F.min_by("doc_id", lot))
    classes = save(classes.toDF("label", "count", "first"), count="count(*)")
    if classes["count"] > max_rows:
        raise ValueError(
            f"{max_rows} rows are too few for {classes['count']} different labels"
        )
    others = (
        labels.join(F.broadcast(classes.rows), "label")
        .filter("doc_id <> first")
        .select("doc_id", "label", (lot * F.col("count")).alias("draw"))
        .orderBy("draw", "doc_id", "label")
        .limit(max_rows - classes["count"])
        .distinct()
    )
    firsts = classes.rows.withColumnRenamed("first", "doc_id").select(
        "doc_id", "label", -lot
    )
    texts = select_id_and_text(documents).join(
        F.broadcast(others.union(firsts)), "doc_id"
    )
    texts = texts.repartition(
        documents.sparkSession.sparkContext.defaultParallelism, "doc_id"
    )
    return texts.groupBy("doc_id", "label", "draw").agg(F.max("text").alias("text"))


def _sum_partials(parts: Iterable[Arrays]) -> Arrays:
    sums = []
    for part in parts:
        sums = [so_far + more for so_far, more in zip(sums, part)] if sums else part
    return sums


def make_sample_aggregator(sample: Stored) -> Callable[..., Arrays]:
    """``total(f, *arguments)``, which adds up ``f(batch, *arguments)`` over a stored sample.

    The sample's rows have a ``draw``, and its ``size`` in bytes was measured. A small one is
    fetched once, which saves a job for each step of training. Very long texts can make even a few
    rows large; then the same sums are worked out by tasks.
    """
    if sample["size"] <= FETCHED_BYTES:
        count = sample["size"] // SLICE_BYTES + 1
        slices = (
            sample.rows.filter(f"pmod(hash(draw), {count}) = {n}") for n in range(count)
        )
        held = [
            batch
            for rows in slices
            for batch in rows.toArrow().sort_by("draw").to_batches()
        ]
        return lambda part, *arguments: _sum_partials(
            part(batch, *arguments) for batch in held
        )

    def total(part: Callable[..., Arrays], *arguments: np.ndarray) -> Arrays:
        def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            if sums := _sum_partials(part(batch, *arguments) for batch in batches):
                yield pa.record_batch({"sums": [pickle.dumps(sums)]})

        parts = sample.rows.coalesce(AGGREGATION_TASKS).mapInArrow(
            sum_batches, "sums binary"
        )
        return _sum_partials(pickle.loads(row.sums) for row in parts.collect())

    return total


def adam(
    start: Sequence[np.ndarray],
    gradients: Callable[..., Sequence[np.ndarray]],
    steps: int,
    rate: float,
) -> list[np.ndarray]:
    """Minimise a loss, given its ``gradients`` at any parameters (Kingma and Ba, 2015)."""
    parameters = [np.array(values, float) for values in start]
    moments = [np.zeros((2, *values.shape)) for values in parameters]
    for step in range(1, steps + 1):
        size = rate * (1 - (step - 1) / steps) * (1 - MOMENT_DECAY**step) ** -0.5
        for values, slope, (mean, square) in zip(
            parameters, gradients(*parameters), moments
        ):
            mean += (1 - MOMENT_DECAY) * (slope - mean)
            square += (1 - MOMENT_DECAY) * (slope**2 - square)
            values -= size * mean / (np.sqrt(square) + 1e-9)
    return parameters


def softmax(scores: np.ndarray) -> np.ndarray:
    weights = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return weights / weights.sum(axis=-1, keepdims=True)
