"""String expressions for join keys, default labels and case normalization."""

from __future__ import annotations

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

DEFAULT_SEVERITY = "normal"


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def dist_version_key(dist: ColumnOrName, version: ColumnOrName) -> Column:
    """Build the ``<dist> <version>`` join key; null if either input is null."""
    return F.concat(dist, F.lit(" "), version)


def release_key(author: ColumnOrName, filename: ColumnOrName) -> Column:
    """Build the ``<author>/<filename>`` join key; null if either input is null."""
    return F.concat(author, F.lit("/"), filename)


def default_severity(severity: ColumnOrName) -> Column:
    """Default a null severity to 'normal', leaving empty strings unchanged."""
    return F.coalesce(severity, F.lit(DEFAULT_SEVERITY))


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters only. ``lower`` would also turn the Kelvin sign into 'k'."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def has_prefix(name: ColumnOrName, prefixes: Sequence[str]) -> Column:
    """Check whether the name starts with any of the prefixes, ignoring ASCII case."""
    if not prefixes:
        return F.lit(False)
    return as_column(name).rlike(f"(?i)^(?:{'|'.join(map(re.escape, prefixes))})")


def words(text: ColumnOrName) -> Column:
    """Split text into lowercase ASCII alphanumeric tokens, preserving order."""
    normalized = F.lower(F.regexp_replace(text, "[^A-Za-z0-9]+", " "))
    return F.array_remove(F.split(normalized, " "), "")
