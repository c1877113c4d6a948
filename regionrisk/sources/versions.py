"""Versioned outputs with atomic commits.

Overwriting a directory in place destroys the previous output before the new one exists. Instead, every write
goes to a new `version=N` directory and is committed by creating a `_done.N` marker next to it. A job
that fails midway leaves the previous version current, and in-flight readers are unaffected. Nothing
is ever deleted; cleanup of old versions is left to the storage retention policy. Each location supports
only one writer at a time.

A version is marked `_outdated.N` before its successor is committed. A cached version list can therefore be
validated with a single existence check instead of a directory listing.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import count
from urllib.parse import quote, unquote

from pyspark.sql import SparkSession

from regionrisk.errors import MissingInputError
from regionrisk.sources import files

VERSION_COLUMN = "version"

_VERSION_DIR_PATTERN = re.compile(rf"{VERSION_COLUMN}=(\d+)")
_COMMIT_MARKER_PATTERN = re.compile(r"_done\.(\d+)(?:\.(.+))?")


@dataclass(frozen=True, order=True)
class Version:
    """A committed write. Its `tag` is an idempotency key that lets a rerun skip the write."""

    number: int
    tag: str
    path: str


class VersionStore:
    """Lists and commits the versions stored at one location."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location)
        self._known: list[Version] = []

    def finished(self) -> list[Version]:
        """Return all committed versions, oldest first."""
        if not self._known or files.exists(
            self.spark, self._outdated_mark(self._known[-1])
        ):
            matches = filter(
                None,
                map(
                    _COMMIT_MARKER_PATTERN.fullmatch,
                    files.list_names(self.spark, self.location),
                ),
            )
            self._known = sorted(
                Version(int(match[1]), unquote(match[2] or ""), self._path(match[1]))
                for match in matches
            )
        return list(self._known)

    def current(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        return max(self.finished(), default=None)

    def has(self, tag: str) -> bool:
        """Return whether a write with this tag has been committed."""
        return any(version.tag == tag for version in self.finished())

    @contextmanager
    def create(self, tag: str = "") -> Iterator[str]:
        """Yield the path of a new version to write to, and commit it if the block exits without an error."""
        committed = self.finished()
        candidates = count(committed[-1].number + 1 if committed else 1)
        number = next(
            candidate
            for candidate in candidates
            if not files.exists(self.spark, self._path(candidate))
        )
        yield self._path(number)
        if committed:
            files.make_folder(self.spark, self._outdated_mark(committed[-1]))
        suffix = f".{quote(tag, safe='')}" if tag else ""
        files.create_text(
            self.spark, files.join(self.location, f"_done.{number}{suffix}")
        )
        self._known = [*committed, Version(number, tag, self._path(number))]

    def _outdated_mark(self, version: Version) -> str:
        return files.join(self.location, f"_outdated.{version.number}")

    def _path(self, number: int | str) -> str:
        return files.join(self.location, f"{VERSION_COLUMN}={number}")


def resolve_path(spark: SparkSession, location: str) -> str | None:
    """Return the current version's path, `location` itself if it is unversioned, or None if there is no data."""
    names = files.list_names(spark, location)
    if any(
        _VERSION_DIR_PATTERN.fullmatch(name) or _COMMIT_MARKER_PATTERN.fullmatch(name)
        for name in names
    ):
        current = VersionStore(spark, location).current()
        return current.path if current and files.exists(spark, current.path) else None
    return str(location) if names or files.is_file(spark, location) else None


def require_path(
    spark: SparkSession, location: str, description: str, artifact: str | None = None
) -> str:
    """Like `resolve_path`, but raise if the input is missing. `artifact` selects an entry in the directory, if present."""
    path = resolve_path(spark, location)
    if path is None:
        raise MissingInputError(f"{description} not found at {location}")
    return (
        files.join(path, artifact)
        if artifact and artifact in files.list_names(spark, path)
        else path
    )
