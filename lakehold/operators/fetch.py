"""Copy source files into landing zones from inside Spark tasks.

The manifest of files to copy is a DataFrame; :func:`fetch_files` spreads it over tasks, and
each task copies its files through a temporary name in a hidden staging folder of the zone,
renaming it into place only when the copy is complete.  A copy is retried on any error (a failed request, a 404, a broken
transfer) up to ``retries`` attempts, ``delay`` seconds apart.  Each file yields one outcome
row instead of an exception, so one bad file never aborts a backfill of many.

Spark may run a task again after an executor is lost.  A repeated task finds the destination
already present and reports ``skipped``; the copy itself is never half-visible because the
rename happens last.  The outcome table should be written once (see the extract job) before
anything reads it, so the copies are not repeated by a second action.
"""

from __future__ import annotations

import os
import shutil
import time
import urllib.parse
import urllib.request
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

from lakehold.session import ship_package
from lakehold.sources.files import open_filesystem

OUTCOME_SCHEMA = ("file_name string, destination string, outcome string, attempts int, "
                  "bytes_written bigint, error string")

_CHUNK = 8 * 1024 * 1024


def _local(path: str) -> str | None:
    parsed = urllib.parse.urlparse(path)
    if parsed.scheme in ("", "file"):
        return urllib.parse.unquote(parsed.path) if parsed.scheme else path
    return None


def _open_source(url: str, timeout: float):
    local = _local(url)
    if local is not None:
        return open(local, "rb")
    return urllib.request.urlopen(url, timeout=timeout)


def _arrow_fs(path: str):
    from pyarrow import fs

    uri = path.replace("s3a://", "s3://", 1)
    return fs.FileSystem.from_uri(uri)


def _exists(path: str) -> bool:
    local = _local(path)
    if local is not None:
        return os.path.exists(local)
    filesystem, inner = _arrow_fs(path)
    from pyarrow import fs

    return filesystem.get_file_info(inner).type != fs.FileType.NotFound


def _check_complete(source, size: int) -> None:
    """Raise if an HTTP response ended before the length it announced."""
    announced = getattr(source, "headers", {}).get("Content-Length")
    if announced is not None and int(announced) != size:
        raise OSError(f"got {size} of {announced} bytes")


def _copy_once(url: str, destination: str, timeout: float) -> int:
    """Copy ``url`` to ``destination``; return the bytes copied.

    The bytes go to ``temp_<name>`` in a staging folder of its own below the zone's hidden
    ``_staging`` folder (names starting with ``_`` are never read as table data), and are renamed
    to the destination only when complete.  Two attempts never share a temporary file, and an
    attempt that dies leaves nothing a reader of the zone would pick up.
    """
    folder, name = destination.rsplit("/", 1)
    staging = f"{folder}/_staging/{uuid.uuid4().hex}"
    temp = f"{staging}/temp_{name}"
    if (table := _local(url)) is not None and os.path.isdir(table):
        return _copy_folder(table, temp, destination)
    local_temp, local_dest = _local(temp), _local(destination)
    with _open_source(url, timeout) as src:
        if local_temp is not None:
            os.makedirs(os.path.dirname(local_temp))
            try:
                with open(local_temp, "xb") as out:
                    shutil.copyfileobj(src, out, _CHUNK)
                size = os.path.getsize(local_temp)
                _check_complete(src, size)
                os.replace(local_temp, local_dest)
            finally:
                if os.path.exists(local_temp):
                    os.remove(local_temp)
                os.rmdir(os.path.dirname(local_temp))
            return size
        filesystem, inner_temp = _arrow_fs(temp)
        _, inner_dest = _arrow_fs(destination)
        inner_staging = inner_temp.rsplit("/", 1)[0]
        filesystem.create_dir(inner_staging, recursive=True)
        size = 0
        try:
            with filesystem.open_output_stream(inner_temp) as out:
                while chunk := src.read(_CHUNK):
                    out.write(chunk)
                    size += len(chunk)
            _check_complete(src, size)
            filesystem.move(inner_temp, inner_dest)
        finally:
            filesystem.delete_dir(inner_staging)
        return size


def _copy_folder(source: str, temp: str, destination: str) -> int:
    """Copy a local folder of files, which one job wrote as one table, and return its bytes.

    Like a single file, it is moved into place as a whole.  That takes a file system with folders:
    with an object store as destination, the copy fails."""
    from pyarrow import fs

    filesystem, inner_temp = open_filesystem(temp)
    filesystem.create_dir(inner_temp, recursive=True)
    try:
        fs.copy_files(source, inner_temp, fs.LocalFileSystem(), filesystem)
        copied = filesystem.get_file_info(fs.FileSelector(inner_temp, recursive=True))
        filesystem.move(inner_temp, open_filesystem(destination)[1])
    finally:
        filesystem.delete_dir(inner_temp.rsplit("/", 1)[0])
    return sum(f.size for f in copied if f.is_file)


def copy_with_retries(url: str, destination: str, retries: int = 3, delay: float = 5.0,
                      timeout: float = 60.0, opener=None) -> tuple[str, int, int | None, str | None]:
    """``(outcome, attempts, bytes_written, error)`` of copying one file."""
    if _exists(destination):
        return "skipped", 0, None, None
    copy = opener or _copy_once
    error = None
    for attempt in range(1, retries + 1):
        try:
            size = copy(url, destination, timeout)
            return "fetched", attempt, size, None
        except Exception as exc:
            error = f"{type(exc).__name__}: {exc}"
            if attempt < retries:
                time.sleep(delay)
    return "failed", retries, None, error


def fetch_files(pending: DataFrame, retries: int = 3, delay: float = 5.0,
                timeout: float = 60.0, parallelism: int = 64, opener=None) -> DataFrame:
    """Copy every ``url`` of ``pending`` to its ``destination``; one outcome row per file.

    The files are spread over ``parallelism`` tasks, which caps how many are copied at once and
    so the load on the source.  ``opener(url, destination, timeout) -> bytes`` replaces the copy step,
    e.g. to inject failures in tests.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for file_name, url, destination in zip(batch["file_name"], batch["url"],
                                                    batch["destination"]):
                result = copy_with_retries(url, destination, retries, delay, timeout, opener)
                rows.append((file_name, destination, *result))
            yield pd.DataFrame(rows, columns=["file_name", "destination", "outcome", "attempts",
                                              "bytes_written", "error"]).astype(
                {"attempts": "int32", "bytes_written": "Int64"})

    ship_package(pending.sparkSession)
    work = pending.select("file_name", "url", "destination")
    return work.repartition(parallelism).mapInPandas(run, OUTCOME_SCHEMA)
