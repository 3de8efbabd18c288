"""The search for one install's releases, run inside a task.

Needed distributions are decided in turn, each with its newest release that still fits. If one has
none left, the earlier choices that are to blame can never stand together. That is remembered, and
the search goes straight back to the last of them (Prosser, 1993). Parts of an install that do not
bear on each other never share any blame, so their efforts add up instead of multiplying.
"""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa

OUTCOME_SCHEMA = pa.schema(
    {"install": pa.int64(), "id": pa.int64(), "serial": pa.int64()}
)


def _satisfies_requirement(need: dict, offer: dict) -> bool:
    return any(
        span["low"] <= offer["rank"] < span["high"] for span in need["intervals"]
    )


def _find_conflict_set(
    offer: dict, chosen: dict, demands: list, failures: list[dict]
) -> set | None:
    """The chosen distributions that together rule a release out, or None if it fits."""
    for requirer, need in demands:
        if not _satisfies_requirement(need, offer):
            return {requirer}
    for need in offer["needs"]:
        if need["dst"] in chosen and not _satisfies_requirement(
            need, chosen[need["dst"]]
        ):
            return {need["dst"]}
    for others in failures:
        if all(chosen.get(other) is release for other, release in others.items()):
            return set(others)
    return None


def _resolve_releases(install: int, offers: dict[int, list[dict]]) -> dict[int, dict]:
    """A release for each distribution that the install then needs; empty if there is no way."""
    chosen = {}
    demands = defaultdict(list)
    failures = defaultdict(list)
    needed = [install]
    while len(chosen) < len(needed):
        turn = needed[len(chosen)]
        blamed = {requirer for requirer, _ in demands[turn][:1]}
        for offer in offers[turn]:
            objection = _find_conflict_set(
                offer, chosen, demands[turn], failures[offer["serial"]]
            )
            if objection is None:
                chosen[turn] = offer
                for need in offer["needs"]:
                    if not demands[need["dst"]] and need["dst"] != install:
                        needed.append(need["dst"])
                    demands[need["dst"]].append((turn, need))
                break
            blamed |= objection
        else:
            if not blamed:
                return {}
            while blamed <= chosen.keys():
                last, undone = chosen.popitem()
                for need in reversed(undone["needs"]):
                    demands[need["dst"]].pop()
                    if not demands[need["dst"]] and need["dst"] != install:
                        needed.pop()
            failures[undone["serial"]].append(
                {other: chosen[other] for other in blamed - {last}}
            )
    return chosen


def search_install(rows):
    """(install, id, serial) of a solution, if any, from a table of the releases that may matter."""
    install = rows["install"][0].as_py()
    offers = defaultdict(list)
    for offer in rows.sort_by([("serial", "descending")]).to_pylist():
        offers[offer["id"]].append(offer)
    return pa.Table.from_pylist(
        list(_resolve_releases(install, offers).values()), OUTCOME_SCHEMA
    )
