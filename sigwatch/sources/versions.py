"""Versioned outputs with atomic commits.

An output is a directory of numbered versions. A version is committed once its marker file exists, and readers use the
latest committed version. A rerun therefore supersedes earlier output without deleting it, and a job that fails midway
leaves the previous version current.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import SparkSession

from sigwatch.sources import files

MARKER_FILE = "_version.json"
VERSION_DIGITS = 8

# Cache the highest version number per output so streaming jobs do not list all versions on every micro-batch.
_max_version_cache: dict[str, int] = {}


@dataclass(frozen=True)
class Version:
    """One version of an output. ``notes`` holds the metadata stored in its commit marker."""

    root: str
    name: str
    notes: dict[str, Any] = field(default_factory=dict)

    @property
    def path(self) -> str:
        return f"{self.root}/{self.name}"


def _list_versions_descending(spark: SparkSession, root: str) -> Iterator[str]:
    return files.names_descending(spark, f"{root}/v{'[0-9]' * VERSION_DIGITS}")


def _format_version_name(number: int) -> str:
    return f"v{number:0{VERSION_DIGITS}d}"


def _get_max_version_number(spark: SparkSession, root: str) -> int:
    """Return the highest version number, committed or not, or 0 if none exists. Assumes consecutive numbering."""
    number = _max_version_cache.get(root, 0)
    if not files.exists(spark, f"{root}/{_format_version_name(number)}"):
        number = int(
            next(_list_versions_descending(spark, root), "v0").removeprefix("v")
        )
    while files.exists(spark, f"{root}/{_format_version_name(number + 1)}"):
        number += 1
    _max_version_cache[root] = number
    return number


def read_version(spark: SparkSession, root: str, name: str) -> Version:
    """Load a committed version of an output by name."""
    return Version(
        root, name, json.loads(files.read_text(spark, f"{root}/{name}/{MARKER_FILE}"))
    )


def list_committed_versions(spark: SparkSession, root: str) -> list[str]:
    """Return the names of all committed versions of an output."""
    fs, marker_glob = files.get_fs_and_path(
        spark, f"{root}/v{'[0-9]' * VERSION_DIGITS}/{MARKER_FILE}"
    )
    return [
        marker.getPath().getParent().getName()
        for marker in fs.globStatus(marker_glob) or []
    ]


def latest_version(spark: SparkSession, root: str) -> Version | None:
    """Return the latest committed version of an output, or ``None`` if there is none."""
    for name in map(
        _format_version_name, range(_get_max_version_number(spark, root), 0, -1)
    ):
        if files.exists(spark, f"{root}/{name}/{MARKER_FILE}"):
            return read_version(spark, root, name)
    return None


def resolve_path(spark: SparkSession, path: str) -> tuple[str, dict[str, Any]]:
    """Return the latest committed version's path and metadata. An unversioned path resolves to itself."""
    version = latest_version(spark, path)
    if version:
        return version.path, version.notes
    if any(_list_versions_descending(spark, path)) or not files.exists(spark, path):
        raise FileNotFoundError(f"nothing finished to read at {path}")
    return path, {}


@contextmanager
def new_version(spark: SparkSession, root: str, **notes: Any) -> Iterator[Version]:
    """Yield a new version with an empty directory, and commit it if the block exits without an error.

    Concurrent writers to the same output are not supported.
    """
    _max_version_cache[root] = _get_max_version_number(spark, root) + 1
    version = Version(root, _format_version_name(_max_version_cache[root]), notes)
    files.make_folder(spark, version.path)
    yield version
    files.write_text(spark, f"{version.path}/{MARKER_FILE}", json.dumps(version.notes))
