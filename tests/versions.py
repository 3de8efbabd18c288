"""Pure-Python reference implementation of version and range logic, used to verify the jobs."""

import operator
import re

COMPARISONS = {"": operator.ge, ">=": operator.ge, ">": operator.gt, "<": operator.lt}
COMPARISONS |= {"<=": operator.le, "==": operator.eq, "!=": operator.ne}


def order(version):
    """Return a sort key for the version, or None if it cannot be parsed."""
    if not (
        match := re.fullmatch(
            r"[vV]?([0-9]+(?:\.[0-9]+)*)(?:_([0-9]+))?", version or ""
        )
    ):
        return None
    major, *rest = match[1].split(".")
    components = [
        major,
        *(re.findall("...", rest[0] + "00") if len(rest) == 1 else rest),
    ]
    return *map(int, components), *[0] * (40 - len(components)), int(match[2] or -1)


def parse_range_clauses(version_range):
    """Return (comparison, sort key) for each clause, or None if the range cannot be parsed."""
    parts = (version_range or "0").split(",")
    matches = [re.match(r" *([<>=!]=|[<>]?)(.*)", part, re.DOTALL) for part in parts]
    clauses = [(COMPARISONS[match[1]], order(match[2].strip(" "))) for match in matches]
    return clauses if all(bound for _, bound in clauses) else None


def satisfies_range(version_range, version):
    key = order(version)
    return not key or all(
        compare(key, bound)
        for compare, bound in parse_range_clauses(version_range) or []
    )
