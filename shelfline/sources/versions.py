"""Atomic, versioned publishing on a plain file system.

Each write goes to its own `version=N` folder and is committed only once its marker is set. If a job
fails midway, readers stay on the previous version and the rerun reuses the same version number.
Published versions are never deleted here; retention is left to the data owner.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import count

from pyspark.sql import SparkSession

from shelfline.sources.filesystem import exists, list_markers, set_marker


@dataclass(frozen=True)
class Versions:
    """The numbered versions in a folder. Concurrent writers are not supported."""

    spark: SparkSession
    folder: str

    def path(self, version: int) -> str:
        return f"{self.folder}/version={version}"

    def published(self) -> list[int]:
        """Return the published version numbers, oldest first."""
        return sorted(
            int(name) for name in list_markers(self.spark, f"{self.folder}/_published")
        )

    def is_published(self, version: int) -> bool:
        """Return whether the version is published. Unlike `published`, this avoids a directory listing."""
        return exists(self.spark, f"{self.folder}/_published/{version}")

    def unused_number(self) -> int:
        """Return the next unused version number, skipping any with partial output from a failed job."""
        candidates = count(max(self.published(), default=0) + 1)
        return next(
            version
            for version in candidates
            if not exists(self.spark, self.path(version))
        )

    def latest(self) -> str:
        """Return the folder of the latest published version."""
        published = self.published()
        if not published:
            raise FileNotFoundError(f"Nothing has been published in {self.folder}.")
        return self.path(published[-1])

    @contextmanager
    def publish(self, version: int | None = None) -> Iterator[str]:
        """Yield the folder for a version (the next one by default) and publish it if the block succeeds."""
        if version is None:
            version = max(self.published(), default=0) + 1
        yield self.path(version)
        set_marker(self.spark, f"{self.folder}/_published", str(version))
