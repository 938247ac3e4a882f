"""Fetch the bytes of the files a manifest names, on the executors.

A manifest row names a file by URL (an index entry's ``path``). ``fetch``
adds ``content`` and ``error`` to each row in one ``mapInArrow`` stage, so a
task downloads the files of its own rows and only the bytes it fetched leave
it. Manifests are small and each row is costly, so the manifest is spread over
``partitions`` tasks first.

Schemes: local paths and ``file:`` through the file system, anything
``pyarrow.fs`` knows (``hdfs:``, ``s3:``, ``gs:``, ...) through it, and
``ftp:``/``http:``/``https:`` through ``urllib`` with a timeout. A
``root``/``mirror`` pair rewrites URLs that start with ``root`` so a mirror or
a local copy serves them. A missing file gives ``error = 'absent'``; other
failures are retried a bounded number of times, then give ``'io_error'``.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftline.session import ship_package

ABSENT = "absent"
IO_ERROR = "io_error"


class _Missing(Exception):
    pass


def _read_local(path: str) -> bytes:
    try:
        with open(path, "rb") as handle:
            return handle.read()
    except FileNotFoundError as err:
        raise _Missing(path) from err


def _read_url(url: str, timeout: float) -> bytes:
    if url.startswith("file:"):
        return _read_local(urllib.request.url2pathname(urllib.parse.urlparse(url).path))
    if "://" not in url:
        return _read_local(url)
    scheme = url.split("://", 1)[0].lower()
    if scheme in ("ftp", "http", "https"):
        try:
            with urllib.request.urlopen(url, timeout=timeout) as response:
                return response.read()
        except urllib.error.HTTPError as err:
            if err.code == 404:
                raise _Missing(url) from err
            raise
        except urllib.error.URLError as err:
            if "550" in str(err.reason) or "No such file" in str(err.reason):
                raise _Missing(url) from err
            raise
    import pyarrow.fs as pafs

    fs, path = pafs.FileSystem.from_uri(url)
    info = fs.get_file_info(path)
    if info.type == pafs.FileType.NotFound:
        raise _Missing(url)
    with fs.open_input_stream(path) as stream:
        return stream.read()


def fetch_one(url: str | None, root: str | None, mirror: str | None, timeout: float, retries: int):
    """``(content, error)`` for one URL."""
    if url is None:
        return None, ABSENT
    if root and mirror and url.startswith(root):
        url = mirror + url[len(root) :]
    for attempt in range(retries + 1):
        try:
            return _read_url(url, timeout), None
        except _Missing:
            return None, ABSENT
        except (OSError, urllib.error.URLError, ValueError):
            if attempt == retries:
                return None, IO_ERROR
            time.sleep(min(2.0**attempt, 30.0))
    return None, IO_ERROR


def fetch(
    manifest: DataFrame,
    url_col: str = "path",
    *,
    root: str | None = None,
    mirror: str | None = None,
    timeout: float = 60.0,
    retries: int = 2,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``content binary`` and ``error string`` to every manifest row."""
    spark = manifest.sparkSession
    ship_package(spark)
    n = partitions or spark.sparkContext.defaultParallelism
    schema = T.StructType(
        manifest.schema.fields + [T.StructField("content", T.BinaryType()), T.StructField("error", T.StringType())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [fetch_one(u, root, mirror, timeout, retries) for u in batch.column(url_col).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                list(batch.columns)
                + [pa.array([r[0] for r in results], pa.binary()), pa.array([r[1] for r in results], pa.string())],
                names=list(batch.schema.names) + ["content", "error"],
            )

    return manifest.repartition(n).mapInArrow(run, schema)


def fetch_versions(entries: DataFrame, **options) -> DataFrame:
    """The files that index entries (``path``, ``date_update``) name, as a file
    table (``url, version, content``). Absent files have no row; a file that
    fails in another way after all retries has null content. ``options`` are
    those of :func:`fetch`."""
    named = entries.select(F.col("path").alias("url"), F.col("date_update").alias("version")).distinct()
    fetched = fetch(named, "url", **options)
    return fetched.where(~F.col("error").eqNullSafe(ABSENT)).select("url", "version", "content")
