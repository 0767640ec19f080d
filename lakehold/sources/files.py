"""Opening files from inside Spark tasks with Arrow's file systems.

Used where a task has to touch files itself: reading footers of many landing files, reading
newly landed files in a stream.  Local paths and ``file:`` URIs use the local file system;
other URIs go to Arrow's file system for their scheme (``s3a://`` is read as ``s3://``), which
takes its credentials from the executor's environment.
"""

from __future__ import annotations

import urllib.parse


def open_filesystem(path: str):
    """``(filesystem, path inside it)`` for a path or URI."""
    from pyarrow import fs

    parsed = urllib.parse.urlparse(path)
    if parsed.scheme in ("", "file"):
        return fs.LocalFileSystem(), urllib.parse.unquote(parsed.path) if parsed.scheme else path
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def open_first_file(path: str):
    """A delivery opened for reading: the file itself, or the first one with data in a folder, as
    all files that one job wrote have the same columns."""
    from pyarrow import fs

    filesystem, inner = open_filesystem(path)
    if filesystem.get_file_info(inner).type == fs.FileType.Directory:
        inner = min(f.path for f in filesystem.get_file_info(fs.FileSelector(inner))
                    if f.is_file and not f.base_name.startswith(("_", ".")))
    return filesystem.open_input_file(inner)
