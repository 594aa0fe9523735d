"""Versioned output folders with atomic commits.

Each write goes to a new numbered subfolder and becomes visible only once an empty commit marker is
created in it. A failed job leaves the previous version active, so readers never see partial
results. Commits need no renames or deletes, so they are also atomic on object stores. Each folder
supports only one writer at a time.
"""

import logging
import re
from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import SparkSession

from tallyhouse.sources.files import FileSystem, join_path

_log = logging.getLogger(__name__)

_COMMIT_MARKER = "_COMMITTED"
_VERSION_FOLDER_PATTERN = re.compile(
    r"v(?P<number>\d+)-(?:(?P<full>full)|delta(?P<since>\d+)?)(?:-(?P<label>.+))?"
)


@dataclass(frozen=True, order=True)
class Version:
    """A single write that supersedes versions from ``since`` onward and builds on earlier ones."""

    number: int
    since: int
    label: str
    path: str


class VersionedFolder:
    """Manages the versions stored under one path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self.files = FileSystem(spark, self.path)
        self._finished: set[Version] = set()
        self._listed: dict[str, Version | None] = {}

    def commit(
        self, write: Callable[[str], None], since: int | None = 0, label: str = ""
    ) -> None:
        """Call ``write`` with a new version folder, then commit it under ``label``.

        Supersedes versions from ``since`` onward: all by default, or none if ``since`` is ``None``.
        """
        next_number = (
            max((version.number for version in self._attempts()), default=0) + 1
        )
        name = f"v{next_number:08d}-" + (
            "full" if since == 0 else f"delta{since or ''}"
        )
        folder = join_path(
            self.path, f"{name}-{quote(label, safe='')}" if label else name
        )
        _log.info("writing %s", folder)
        write(folder)
        self.files.create(join_path(folder, _COMMIT_MARKER))
        _log.info("committed %s", folder)

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return any(map(self._is_finished, reversed(self._attempts())))

    def labelled(self, label: str) -> list[Version]:
        """Return the committed versions with ``label``; empty if it has not been applied."""
        return [
            v for v in self._attempts() if v.label == label and self._is_finished(v)
        ]

    def labels(self) -> list[str]:
        """Return the distinct labels of all committed versions, oldest first."""
        committed_labels = (
            v.label for v in self._attempts() if v.label and self._is_finished(v)
        )
        return list(dict.fromkeys(committed_labels))

    def in_force(self, as_of: str | None = None) -> list[Version]:
        """Return the active (not superseded) versions, now or as of the label ``as_of``."""
        active_versions: list[Version] = []
        for version in reversed(self._attempts()):
            if active_versions:
                is_candidate = version.number < active_versions[-1].since
            else:
                is_candidate = as_of in (None, version.label)
            if is_candidate and self._is_finished(version):
                active_versions.append(version)
        return active_versions[::-1]

    def superseded(self) -> list[str]:
        """Return the older, inactive version folders that a retention job may delete."""
        active = self.in_force()
        return [
            v.path
            for v in self._attempts()
            if active and v < active[-1] and v not in active
        ]

    def _is_finished(self, version: Version) -> bool:
        if version not in self._finished and self.files.exists(
            join_path(version.path, _COMMIT_MARKER)
        ):
            self._finished.add(version)
        return version in self._finished

    def _attempts(self) -> list[Version]:
        folder_names = self.files.names_in(self.path)
        self._listed = {
            name: self._listed.get(name) or self._parsed(name)
            for name in sorted(folder_names)
        }
        return list(filter(None, self._listed.values()))

    def _parsed(self, folder_name: str) -> Version | None:
        match = _VERSION_FOLDER_PATTERN.fullmatch(folder_name)
        return match and Version(
            number=int(match["number"]),
            since=0 if match["full"] else int(match["since"] or match["number"]),
            label=unquote(match["label"] or ""),
            path=join_path(self.path, folder_name),
        )
