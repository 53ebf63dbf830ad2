"""Commit log that tracks a table's live versions, so readers can avoid directory listings."""

from __future__ import annotations

import json
import re
from typing import NamedTuple

from edgeloom.sources.filesystem import Folder

# Naming scheme for legacy (pre-manifest) versions. A "since-N" version is a compaction of all versions from N onward.
UNLISTED_VERSION = re.compile(
    r"\d{10}\.(?P<kind>snapshot|changes|since-(?P<since>\d{10}))\.(?P<batch>[\w-]+)\.\w{8}"
)
# Entry number reserved for recording the batches of legacy versions.
UNLISTED_ENTRY = 0


class Version(NamedTuple):
    """Metadata for a version directory, which has per-bucket subdirectories when ``buckets`` is greater than 1."""

    folder: str
    batch: str
    rows: int
    buckets: int
    empty_buckets: list[int]


class Manifest:
    """A log of consecutively numbered entries, each listing the live versions after one write, newest last.

    Writing the entry commits the version. An entry is skipped if it is truncated or its version is not marked
    as complete. A read takes only a few filesystem requests, however long the version history is.

    Legacy tables without a manifest are resolved from their directory names until the next write creates one.
    """

    def __init__(self, table: Folder) -> None:
        self._table = table
        self._seen = 0

    def last_number(self) -> int:
        """Return the latest entry number, using exponential search from the last entry seen."""
        step = 1
        while step:
            if self._entry(self._seen + step).exists():
                self._seen, step = self._seen + step, 2 * step
            else:
                step //= 2
        return self._seen

    def live(self) -> list[Version]:
        return self._listed() or _get_live_versions(self._unlisted())

    def has_batch(self, batch: str) -> bool:
        if not self._listed():
            return any(match["batch"] == batch for match in self._unlisted())
        attempts = [
            int(entry_number) for entry_number in self._attempts(batch).children("*")
        ]
        return UNLISTED_ENTRY in attempts or any(
            live and live[-1].batch == batch for live in map(self._read, attempts)
        )

    def commit(self, entry_number: int, versions: list[Version]) -> None:
        """Write a manifest entry. Fails if another writer has already used ``entry_number``."""
        if not self._listed():
            for match in self._unlisted():
                (self._attempts(match["batch"]) / str(UNLISTED_ENTRY)).touch()
        (self._attempts(versions[-1].batch) / str(entry_number)).touch()
        self._entry(entry_number).write_text(
            json.dumps([version._asdict() for version in versions])
        )

    def _listed(self) -> list[Version]:
        return next(filter(None, map(self._read, range(self.last_number(), 0, -1))), [])

    def _unlisted(self) -> list[re.Match]:
        return list(
            filter(
                None, map(UNLISTED_VERSION.fullmatch, self._table.complete_children())
            )
        )

    def _read(self, entry_number: int) -> list[Version]:
        entry = self._entry(entry_number)
        try:
            versions = [
                Version(**fields)
                for fields in json.loads(entry.read_text() if entry.exists() else "")
            ]
        except json.JSONDecodeError:
            return []
        return versions if (self._table / versions[-1].folder).is_complete() else []

    def _entry(self, entry_number: int) -> Folder:
        return self._table / f"_manifest/{entry_number:010d}.json"

    def _attempts(self, batch: str) -> Folder:
        return self._table / f"_manifest/batches/{batch}"


def _get_live_versions(matches: list[re.Match]) -> list[Version]:
    """Return legacy versions that are not superseded. They report zero rows, so the next compaction buckets them."""
    live_versions: list[Version] = []
    for match in matches:
        if match["kind"] == "snapshot":
            live_versions = []
        elif match["since"]:
            live_versions = [
                version for version in live_versions if version.folder < match["since"]
            ]
        live_versions.append(
            Version(match.string, match["batch"], rows=0, buckets=1, empty_buckets=[])
        )
    return live_versions
