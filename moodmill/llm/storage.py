"""Resolve Spark paths to Arrow filesystems so that tasks can open binary files directly."""

from __future__ import annotations

from urllib.parse import quote

from pyarrow.fs import FileSystem, LocalFileSystem

# Hadoop URI schemes mapped to their Arrow equivalents.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem for a Spark path and the path within it. Paths without a scheme are local."""
    scheme, colon, rest = path.partition(":")
    if not colon or "/" in scheme:
        return LocalFileSystem(), path
    if scheme == "file":
        return LocalFileSystem(), "/" + rest.lstrip("/")
    return FileSystem.from_uri(
        f"{ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )
