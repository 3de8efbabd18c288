"""The ratings download, a CSV file of ``distribution,rating,review_count``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotlens.sources.catalog import SourceError
from depotlens.sources.listings import read_listing

RATINGS_SCHEMA = {
    "distribution": "string",
    "rating": "string",
    "review_count": "bigint",
}
HEADER = ",".join(RATINGS_SCHEMA)

# Spark's CSV parser repairs stray quotes and trims numbers, so validate lines with a regex instead.
_TEXT_FIELD = '([^",]*+|"[^"]*+(?:""[^"]*+)*+")'
_COUNT_FIELD = '([0-9]{0,18}|"[0-9]{0,18}")'
VALID_LINE = rf"^{_TEXT_FIELD},{_TEXT_FIELD},{_COUNT_FIELD}\z"


def _extract_field(position: int) -> Column:
    """Extract and unquote a field, returning null if it is empty or the line is malformed."""
    raw_field = F.regexp_extract("line", VALID_LINE, position)
    unquoted = F.replace(
        F.regexp_replace(raw_field, r'^"|"\z', ""), F.lit('""'), F.lit('"')
    )
    return F.nullif(unquoted, F.lit(""))


def is_malformed(line_col: str) -> Column:
    """Flag lines that are not a valid row, the header or empty."""
    return ~(F.col(line_col).isin("", HEADER) | F.col(line_col).rlike(VALID_LINE))


def parse_ratings(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Parse the ratings lines in ``download_lines`` into typed rows with a ``malformed`` flag.

    If ``strict`` is set, raise ``SourceError`` when any line is malformed.
    """
    fields = [
        _extract_field(position).cast(dtype).alias(name)
        for position, (name, dtype) in enumerate(RATINGS_SCHEMA.items(), start=1)
    ]
    line = F.col("line")
    ratings = lines.filter(
        (F.col("listing") == "ratings") & ~line.isin("", HEADER)
    ).select("line_id", *fields, is_malformed("line").alias("malformed"))
    if strict:
        count, first_id = (
            ratings.filter("malformed").agg(F.count("*"), F.min("line_id")).first()
        )
        if count:
            raise SourceError(
                f"{count} malformed ratings lines, the first with line_id {first_id}"
            )
    return ratings


def read_ratings_file(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Parse a downloaded ratings file, raising on malformed lines if ``strict`` is set."""
    return parse_ratings(read_listing(spark, path, "ratings"), strict)
