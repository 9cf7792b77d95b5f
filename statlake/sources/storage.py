"""Opening files of shared storage inside tasks, by the same URIs that Spark uses."""

from __future__ import annotations

from pyarrow import fs

#: Hadoop's names of object stores and the names that Arrow has for them.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def open_storage(uri: str) -> tuple[fs.FileSystem, str]:
    """The filesystem of a URI and the path in it; a plain path is a local or mounted one."""
    scheme, found, rest = uri.partition(":")
    if found and scheme in ARROW_SCHEMES:
        uri = f"{ARROW_SCHEMES[scheme]}:{rest}"
    elif scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(uri)
