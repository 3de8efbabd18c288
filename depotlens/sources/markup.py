"""Parse JSON and YAML metadata documents on executors, preserving scalars as strings.

Spark has no YAML reader, and ``from_json`` neither preserves the original formatting of numbers
nor rejects trailing content after the first value.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
import yaml

# Maps each top-level requirements section to its dependency phase.
SECTION_PHASES = {
    "requires": "runtime",
    "build_requires": "build",
    "configure_requires": "configure",
}

_REQUIREMENT = pa.struct(
    [(name, pa.string()) for name in ("module", "version", "phase")]
)
SCAN_SCHEMA = pa.schema(
    [
        ("release", pa.string()),
        ("meta", pa.int64()),
        ("meta_license", pa.string()),
        ("requirements", pa.list_(_REQUIREMENT)),
    ]
)


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _load_json(text: str) -> object:
    return json.loads(
        text, parse_int=str, parse_float=str, parse_constant=_reject_constant
    )


def _load_yaml(text: str) -> object:
    """Build the document from parser events, so that deep nesting cannot overflow the stack."""
    anchors: dict[str | None, object] = {}
    collection_stack: list[tuple[str | None, list]] = [(None, [])]
    for event in yaml.parse(text, getattr(yaml, "CBaseLoader", yaml.BaseLoader)):
        if isinstance(event, yaml.ScalarEvent):
            value = anchors[event.anchor] = (
                None if event.value == "~" and not event.style else event.value
            )
        elif isinstance(event, yaml.CollectionStartEvent):
            anchors[event.anchor] = []
            collection_stack.append((event.anchor, []))
            continue
        elif isinstance(event, yaml.CollectionEndEvent):
            anchor, value = collection_stack.pop()
            if isinstance(event, yaml.MappingEndEvent):
                keys = ("~" if key is None else key for key in value[::2])
                value = {k: v for k, v in zip(keys, value[1::2]) if isinstance(k, str)}
            anchors[anchor] = value
        elif isinstance(event, yaml.AliasEvent):
            if event.anchor not in anchors:
                raise ValueError(f"undefined alias {event.anchor}")
            value = anchors[event.anchor]
        else:
            continue
        collection_stack[-1][1].append(value)
    documents = collection_stack[0][1]
    return documents[0] if len(documents) == 1 else None


_LOADERS = {"json": _load_json, "yaml": _load_yaml}


def _scalar_to_text(value: object) -> str | None:
    """Convert a scalar to a string.

    Escape sequences can produce lone surrogates, which are replaced as UTF-8 cannot encode them.
    """
    if isinstance(value, bool):
        return json.dumps(value)
    if not isinstance(value, str):
        return None
    return value if value.isascii() else value.encode(errors="replace").decode()


def scan_document(format: str | None, text: str | None) -> dict:
    """Extract ``meta``, ``meta_license`` and ``requirements``; ``meta`` is 0 for invalid input."""
    try:
        document = _LOADERS[format](text) if text and format in _LOADERS else None
    except (ValueError, RecursionError, yaml.YAMLError):
        document = None
    if not isinstance(document, dict):
        return {"meta": 0, "meta_license": None, "requirements": []}
    requirements = [
        (_scalar_to_text(module), _scalar_to_text(version), phase)
        for section, phase in SECTION_PHASES.items()
        if isinstance(document.get(section), dict)
        for module, version in document[section].items()
    ]
    meta_license = _scalar_to_text(document.get("license"))
    return {"meta": 1, "meta_license": meta_license, "requirements": requirements}


def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse Arrow batches of (release, format, text) into batches matching ``SCAN_SCHEMA``."""
    for batch in batches:
        parsed_rows = [
            {"release": row["release"], **scan_document(row["format"], row["text"])}
            for row in batch.to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(parsed_rows, SCAN_SCHEMA)
