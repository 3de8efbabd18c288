"""Version cleaning and comparison. Versions always remain strings, so 1.10 does not become 1.1."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from depotlens.functions.text import ColumnOrName, as_column

# Declared versions with one of these prefixes are cleaned by stripping the invalid characters.
DIRTY_VERSION_PREFIXES = (">", "v", "V")
INVALID_VERSION_CHARS = "[^0-9._]"
ANY_VERSION = "0"

# The two comparable version formats: decimal (1.25) and dotted (1.2.5).
DECIMAL_VERSION = r"^[0-9]+(?:\.[0-9]+)?\z"
DOTTED_VERSION = r"^[0-9]++(?:\.[0-9]++){2,}+\z"

RANGE_CLAUSE = r"^ *([<>]=?|[=!]=|) *([^ ]+) *\z"
# Sentinels that sort below and above every ``version_sort_key`` value.
NO_LOWER_LIMIT, NO_UPPER_LIMIT = "", "~"


def is_dirty_version(version: ColumnOrName) -> Column:
    """Check whether ``clean_version`` would rewrite this version."""
    return as_column(version).substr(1, 1).isin(*DIRTY_VERSION_PREFIXES)


def clean_version(version: ColumnOrName) -> Column:
    """Strip a version such as '>= 1.2' or 'v1.2.3' down to digits, dots and underscores."""
    version = as_column(version)
    stripped = F.regexp_replace(version, INVALID_VERSION_CHARS, "")
    return F.when(is_dirty_version(version), stripped).otherwise(version)


def default_null_version(version: ColumnOrName) -> Column:
    """Default a null required version to ``ANY_VERSION``."""
    return F.coalesce(version, F.lit(ANY_VERSION))


def default_empty_version(
    version: ColumnOrName, core: ColumnOrName
) -> tuple[Column, Column]:
    """Return ``(version, core)``, set to ``(ANY_VERSION, 0)`` where the version is empty."""
    version = as_column(version)
    is_empty = version == ""
    return (
        F.when(is_empty, ANY_VERSION).otherwise(version),
        F.when(is_empty, 0.0).otherwise(as_column(core)),
    )


def _integer_sort_key(digits: Column) -> Column:
    """Build a length-prefixed string key that sorts integers of any size numerically."""
    significant = F.ltrim(digits, F.lit("0"))
    return F.concat(F.lpad(F.length(significant).cast("string"), 10, "0"), significant)


def decimal_order(version: ColumnOrName) -> Column:
    """Build a string key that sorts decimal versions by exact value; null for other formats."""
    version = as_column(version)
    integer_key = _integer_sort_key(F.substring_index(version, ".", 1))
    fraction = F.rtrim(F.regexp_extract(version, r"\.([0-9]+)", 1), F.lit("0"))
    return F.when(version.rlike(DECIMAL_VERSION), F.concat(integer_key, fraction))


def _dotted_sort_key(dotted: Column) -> Column:
    """Build a string sort key for dot-separated integers, treating missing components as 0."""
    components = F.split(F.regexp_replace(dotted, r"(?:\.0*+)++\z", ""), r"\.")
    return F.array_join(F.transform(components, _integer_sort_key), ".")


def dotted_order(version: ColumnOrName) -> Column:
    """Build a string key that sorts dotted versions by component; null for other formats."""
    version = as_column(version)
    return F.when(version.rlike(DOTTED_VERSION), _dotted_sort_key(version))


def release_order(version: ColumnOrName) -> Column:
    """Build a common sort key for decimal and dotted versions; null for other formats.

    1.002003 equals 1.2.3. A leading 'v' and a trial suffix such as '_01' are ignored.
    """
    base_version = F.regexp_replace(version, r"^[vV]|_[0-9]+\z", "")
    padded = F.regexp_replace(base_version, r"(\.[0-9]+)", r"$1\0\0")
    components = F.regexp_extract_all(padded, F.lit("^[0-9]+|[0-9]{3}"), 0)
    dotted = F.when(base_version.rlike(DOTTED_VERSION), base_version).when(
        base_version.rlike(DECIMAL_VERSION), F.array_join(components, ".")
    )
    return _dotted_sort_key(dotted)


def version_sort_key(version: ColumnOrName) -> Column:
    """Like ``release_order``, but sort trial versions after their base version, by trial number."""
    trial_number = F.nullif(F.regexp_extract(version, r"_([0-9]+)\z", 1), F.lit(""))
    suffix = F.coalesce(
        F.concat(F.lit("#"), _integer_sort_key(trial_number)), F.lit("")
    )
    return F.concat(release_order(version), suffix)


def just_above(order: ColumnOrName) -> Column:
    """Return a key that sorts after a ``version_sort_key`` value and before every greater one."""
    return F.concat(order, F.lit("!"))


def _parse_range_clauses(version_range: ColumnOrName) -> Column:
    """Parse clauses into (operator, at) structs; ``at`` is the sort key, or null if invalid."""

    def parse_clause(clause: Column) -> Column:
        operator, version = (
            F.regexp_extract(clause, RANGE_CLAUSE, group) for group in (1, 2)
        )
        return F.struct(
            operator.alias("operator"), version_sort_key(version).alias("at")
        )

    normalized = F.coalesce(
        F.nullif(as_column(version_range), F.lit("")), F.lit(ANY_VERSION)
    )
    return F.transform(F.split(normalized, ","), parse_clause)


def is_valid_range(version_range: ColumnOrName) -> Column:
    """Check whether a range is empty or a comma-separated list of clauses such as '>= 1.2'.

    Supported operators are >=, >, <=, <, == and !=. A bare version is an inclusive lower bound.
    """
    return F.forall(
        _parse_range_clauses(version_range), lambda clause: clause["at"].isNotNull()
    )


def version_intervals(version_range: ColumnOrName) -> Column:
    """Convert a range to disjoint half-open [low, high) intervals over ``version_sort_key``.

    An invalid range is treated as unbounded.
    """

    def build_intervals(clauses: Column) -> Column:
        is_valid = F.forall(clauses, lambda clause: clause["at"].isNotNull())

        def get_keys(*operators: str) -> Column:
            return F.filter(
                clauses, lambda c: is_valid & c["operator"].isin(*operators)
            )["at"]

        def get_successors(sort_keys: Column) -> Column:
            return F.transform(sort_keys, just_above)

        low = F.array_max(
            F.concat(
                F.lit([NO_LOWER_LIMIT]),
                get_keys("", ">=", "=="),
                get_successors(get_keys(">")),
            )
        )
        high = F.array_min(
            F.concat(
                F.lit([NO_UPPER_LIMIT]),
                get_keys("<"),
                get_successors(get_keys("<=", "==")),
            )
        )
        excluded_keys = F.sort_array(get_keys("!="))
        intervals = F.zip_with(
            F.concat(F.array(low), get_successors(excluded_keys)),
            excluded_keys,
            lambda a, b: F.struct(
                F.greatest(a, low).alias("low"), F.least(b, high).alias("high")
            ),
        )
        return F.filter(intervals, lambda interval: interval["low"] < interval["high"])

    # Bind the clauses to a lambda variable so they are parsed once, not on every reference.
    return F.transform(F.array(_parse_range_clauses(version_range)), build_intervals)[0]
