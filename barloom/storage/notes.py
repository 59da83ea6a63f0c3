"""Small metadata records persisted between job runs, such as a table's schema."""

from __future__ import annotations

import json
from typing import Any

from barloom.storage.folders import Folder


class MetadataLog:
    """An append-only log of immutable JSON files numbered from 0. The latest entry is current."""

    def __init__(self, folder: Folder):
        self._folder = folder

    def latest(self) -> Any | None:
        """Return the latest entry, or None if the log is empty."""
        count = self._count()
        return (
            json.loads(self._folder.read_text(f"{count - 1}.json")) if count else None
        )

    def record(self, entry: Any) -> None:
        """Append an entry atomically; readers see either the complete entry or the previous one."""
        self._folder.write_text(f"{self._count()}.json", json.dumps(entry))

    def _count(self) -> int:
        return self._folder.count_numbered(".json")
