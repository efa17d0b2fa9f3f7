"""Publish versioned output atomically so that readers never see a partial write.

Each write goes to a new numbered subdirectory (`v000001`, `v000002`, ...) and is committed by writing
its manifest. Directories are never renamed or overwritten, so this is also safe on object stores.
Each versioned directory supports only one writer at a time.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from marketlens.sources.files import StoragePath

MANIFEST_FILE = "_manifest.json"
CURRENT_VERSION_FILE = "_CURRENT"

_VERSION_NAME = re.compile(r"v([0-9]{6,})")


@dataclass(frozen=True)
class Version:
    """A committed version directory and its manifest."""

    number: int
    path: str
    manifest: dict[str, Any]


class VersionedFolder:
    """A directory of numbered, immutable versions."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = StoragePath(spark, path)
        self._written_here: dict[int, StoragePath] = {}

    def publish(self, write_fn: Callable[[str], None], **manifest: Any) -> Version:
        """Call `write_fn` with a new subdirectory path, then commit it as the latest version."""
        number = max(self._numbers(), default=0) + 1
        version_dir = self._subfolder(number)
        write_fn(version_dir.path)
        (version_dir / MANIFEST_FILE).write_text(json.dumps(manifest))
        self._written_here[number] = version_dir
        return Version(number, version_dir.path, manifest)

    def newest_first(self) -> Iterator[Version]:
        """Yield committed versions, newest first, skipping directories left by interrupted writes."""
        for number in sorted(self._numbers(), reverse=True):
            version_dir = self._subfolder(number)
            manifest_file = version_dir / MANIFEST_FILE
            if manifest_file.exists():
                yield Version(
                    number, version_dir.path, json.loads(manifest_file.read_text())
                )

    def exists(self) -> bool:
        """Return whether a committed version exists."""
        return next(self.newest_first(), None) is not None

    def latest(self) -> Version:
        for version in self.newest_first():
            return version
        raise FileNotFoundError(
            f"Nothing complete has been written to {self._folder.path}"
        )

    def point_to(self, version: Version) -> None:
        """Write the version's directory name to `CURRENT_VERSION_FILE`, for tools that do not read manifests."""
        (self._folder / CURRENT_VERSION_FILE).rewrite_text(
            version.path.rpartition("/")[2]
        )

    def discard_own_before(self, number: int, but: Collection[int] = ()) -> None:
        """Delete versions older than `number` that this instance wrote, except those listed in `but`.

        Versions written by earlier runs are left to the storage retention policy.
        """
        for superseded in [
            candidate
            for candidate in self._written_here
            if candidate < number and candidate not in but
        ]:
            self._written_here.pop(superseded).remove()

    def _numbers(self) -> list[int]:
        return [
            int(match[1])
            for match in map(_VERSION_NAME.fullmatch, self._folder.names())
            if match
        ]

    def _subfolder(self, number: int) -> StoragePath:
        return self._folder / f"v{number:06d}"
