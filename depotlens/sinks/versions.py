"""Atomic writes using numbered version folders.

An output folder contains versions such as ``v00000003-full-<random>``. A version is visible to
readers only once it has a commit marker, so a writer can safely fail at any point. Assumes a
single writer at a time.

Nothing is ever overwritten, and an application deletes only the versions and drafts it created.
``leftovers`` scans storage for data left by earlier applications, in the output folder or as
drafts in the shared folder, and reports its size for external cleanup.
"""

from __future__ import annotations

import hashlib
import logging
import re
import threading
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import SparkSession

from depotlens.runtime.files import Folder
from depotlens.runtime.scratch import ScratchFolder, find_scratch, scratch_folder

log = logging.getLogger(__name__)

COMMIT_MARKER = "_COMMITTED"
VERSION_NAME = re.compile(r"v(?P<number>[0-9]{8})-(?P<kind>full|delta)-[0-9a-f]{8,}")


class Version(NamedTuple):
    """A committed version. A full version supersedes all earlier ones; a delta adds to them."""

    number: int
    full: bool
    path: str


class VersionFolder(NamedTuple):
    """A folder containing a complete or partially written version.

    ``status`` is ``current`` if it is served to readers, ``kept`` or ``obsolete`` if it was
    superseded, and ``unfinished`` if it was never committed.
    """

    version: str
    status: str
    path: str

    @property
    def freeable(self) -> bool:
        return self.status in ("obsolete", "unfinished")


class ReclaimableFolder(NamedTuple):
    """An unused folder, with its total size and the size of each table or copy in it, in bytes."""

    path: str
    status: str
    bytes: int
    parts: dict[str, int]


class Draft:
    """An uncommitted version being written under ``path``.

    Where renames are cheap, the draft is staged in scratch space so that a killed writer leaves
    nothing in the output. On object stores it is written in place, with no marker until the commit.
    """

    def __init__(self, target: ScratchFolder, staging: ScratchFolder | None):
        self.target = target
        self.in_scratch = staging is not None and staging.moves_cheaply_to(target)
        self._folder = staging if self.in_scratch else target
        self.path = self._folder.path

    def commit(self) -> None:
        if self.in_scratch:
            self._folder.move_to(self.target)
        self.target.touch(COMMIT_MARKER)

    def discard(self) -> None:
        """Delete the written data, whether or not it was committed."""
        self._folder.remove()
        self.target.remove()


# Drafts started by this application, keyed by output folder.
_active_drafts: dict[str, list[Draft]] = {}
_active_drafts_lock = threading.Lock()


class VersionLog:
    """Manages the versions in one output folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.root = Folder(spark, path)

    def _newest_first(self) -> Iterator[Version]:
        for name in sorted(self.root.entries(), reverse=True):
            match = VERSION_NAME.fullmatch(name)
            if match and self.root.contains(f"{name}/{COMMIT_MARKER}"):
                path = f"{self.root.path}/{name}"
                yield Version(int(match["number"]), match["kind"] == "full", path)

    @property
    def _draft_label(self) -> str:
        """The label that identifies this output's drafts in the shared folder."""
        return f"draft-{hashlib.sha256(self.root.uri.encode()).hexdigest()[:16]}"

    def next_number(self) -> int:
        return next((version.number + 1 for version in self._newest_first()), 0)

    def live(self, keep: int = 1) -> list[Version]:
        """Return the last ``keep`` full versions and their subsequent deltas, oldest first."""
        if keep < 1:
            raise ValueError("at least the current version must be kept")
        versions = []
        for version in self._newest_first():
            versions.append(version)
            keep -= version.full
            if not keep:
                break
        return versions[::-1]

    def current(self) -> Version:
        for version in self._newest_first():
            return version
        raise FileNotFoundError(f"nothing has been committed to {self.root.path}")

    def obsolete(self, keep: int = 1) -> list[str]:
        """Return paths of superseded or abandoned versions. Call only when no writer is active."""
        live_paths = {version.path for version in self.live(keep)}
        names = filter(VERSION_NAME.fullmatch, self.root.entries())
        return sorted({f"{self.root.path}/{name}" for name in names} - live_paths)

    def inventory(self, keep: int = 1) -> list[VersionFolder]:
        """List the versions and drafts written by any application, sorted by name."""
        statuses = {version.path: "obsolete" for version in self._newest_first()}
        statuses |= {version.path: "kept" for version in self.live(keep)}
        statuses |= {version.path: "current" for version in self.live()}
        names = filter(VERSION_NAME.fullmatch, self.root.entries())
        folders = [(name, f"{self.root.path}/{name}") for name in names]
        for path in find_scratch(self.spark, self._draft_label):
            if match := VERSION_NAME.search(path.rpartition("/")[2]):
                folders.append((match[0], path))
        return sorted(
            VersionFolder(name, statuses.get(path, "unfinished"), path)
            for name, path in folders
        )

    def leftovers(self, keep: int = 1) -> list[ReclaimableFolder]:
        """List reclaimable folders. Drafts that are still being written count as unfinished."""

        def measure_folder(path: str, status: str) -> ReclaimableFolder:
            folder = Folder(self.spark, path)
            names = sorted(
                name for name in folder.entries() if not name.startswith(("_", "."))
            )
            sizes = {
                name: Folder(self.spark, f"{path}/{name}").size_in_bytes()
                for name in names
            }
            return ReclaimableFolder(path, status, folder.size_in_bytes(), sizes)

        return [
            measure_folder(f.path, f.status) for f in self.inventory(keep) if f.freeable
        ]

    def expire(self, keep: int = 1) -> None:
        """Delete this application's abandoned drafts and its versions before the last ``keep``."""
        live_paths = {version.path for version in self.live(keep)}
        with _active_drafts_lock:
            drafts = _active_drafts.get(self.root.path, [])
            _active_drafts[self.root.path] = [
                d for d in drafts if d.target.path in live_paths
            ]
        for draft in drafts:
            if draft.target.path not in live_paths:
                draft.discard()
        if orphaned_paths := self.obsolete(keep):
            log.warning(
                "earlier applications left obsolete versions: %s",
                ", ".join(orphaned_paths),
            )

    def begin(
        self, number: int | None = None, full: bool = True, in_place: bool = False
    ) -> Draft:
        """Start a draft of the next version. ``in_place`` skips staging, as on an object store."""
        number = self.next_number() if number is None else number
        label = f"v{number:08d}-{'full' if full else 'delta'}"
        target = ScratchFolder(self.spark, self.root.path, label)
        staging = scratch_folder(self.spark, f"{self._draft_label}-{target.name}")
        draft = Draft(target, None if in_place else staging)
        if full:
            with _active_drafts_lock:
                _active_drafts.setdefault(self.root.path, []).append(draft)
        return draft
