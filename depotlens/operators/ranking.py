"""Top-k selections."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MASK_BITS = 63


def top_k(
    distributions: DataFrame, order_col: str = "weight", k: int = 100
) -> DataFrame:
    """Return the top ``k`` rows by ``order_col`` with their ``position``, breaking ties by name.

    Each task keeps only its local top ``k``, so the unpartitioned window sees only ``k`` rows.
    """
    order = [F.desc(order_col), F.asc("distribution")]
    position = F.row_number().over(Window.orderBy(*order)).cast("long")
    return (
        distributions.orderBy(*order).limit(k).select(position.alias("position"), "*")
    )


def assign_top_k_bits(df: DataFrame, order_col: str, k: int = MASK_BITS) -> DataFrame:
    """Return (id, value) for up to ``k`` top rows by ``order_col``, each with its own bigint bit."""
    order = [F.desc(order_col), F.xxhash64("id")]
    top_rows = df.orderBy(*order).limit(min(k, MASK_BITS))
    ranked = top_rows.withColumn("place", F.row_number().over(Window.orderBy(*order)))
    return ranked.selectExpr("id", "shiftleft(1L, place - 1) AS value")
