"""Table storage with atomic writes, backed by a commit log.

Rows are written to a new data folder. A versioned commit record listing the table's data folders
is then published atomically. Until it is published, readers see the previous state.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from shopstrata.sources.files import HadoopFileSystem

_DATA_FOLDER = "data"


class TableFolder:
    """A table's data folders and commit log. Supports a single writer and concurrent readers."""

    def __init__(self, fs: HadoopFileSystem, path: str):
        self._files, self.path = fs, path

    def path_of(self, folder: str) -> str:
        return f"{self.path}/{folder}"

    def state(self) -> dict | None:
        """Return the latest committed state, or None if there are no commits."""
        return self._last_record()["state"]

    def commit(self, state: dict, folders: Iterable[str]) -> None:
        """Commit ``state`` and delete newly unreferenced data folders that this run created."""
        previous_record = self._last_record()
        folders = sorted(folders)
        record = {
            "number": previous_record["number"] + 1,
            "folders": folders,
            "state": state,
        }
        self._files.publish_text(
            self._record_path(record["number"]), json.dumps(record)
        )
        for folder in set(previous_record["folders"]) - set(folders):
            self._files.discard(self.path_of(folder))

    @contextmanager
    def new_folder(self) -> Iterator[str]:
        """Create an empty data folder and yield its name. Delete it if the block raises."""
        folder = f"{_DATA_FOLDER}-{self._last_number() + 1}-{uuid.uuid4().hex[:12]}"
        self._files.claim(self.path_of(folder))
        try:
            yield folder
        except BaseException:
            self._files.discard(self.path_of(folder))
            raise

    def superseded(self) -> list[str]:
        """Return the paths of unreferenced data folders left by earlier runs."""
        record = self._last_record()
        return [
            self.path_of(name)
            for name in self._files.subfolders(self.path)
            if name.startswith(f"{_DATA_FOLDER}-") and name not in record["folders"]
            # A higher version belongs to a write that may still be in progress.
            and int(name.split("-")[1]) <= record["number"]
        ]

    def _record_path(self, version: int) -> str:
        return f"{self.path}/_commits/{version}.json"

    def _last_number(self) -> int:
        """Find the latest commit version by binary search, relying on versions having no gaps."""

        def is_uncommitted(version: int) -> bool:
            return not self._files.exists(self._record_path(version))

        upper_bound = 1
        while not is_uncommitted(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_uncommitted
            )
            - 1
        )

    def _last_record(self) -> dict:
        if version := self._last_number():
            return json.loads(self._files.read_text(self._record_path(version)))
        return {"number": 0, "folders": [], "state": None}
