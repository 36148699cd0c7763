"""Byte-for-byte file ingestion on executors.

A manifest of source URIs is copied into a destination folder, one task per
file, each to a deterministic name. Bytes are streamed in chunks (a file
never has to fit in memory) to a temporary name and renamed, so that a rerun
task never leaves a partial file. Empty or failed downloads store nothing and
are reported in the returned manifest.
"""

from __future__ import annotations

import hashlib
import os
import urllib.parse
import urllib.request
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from salesmart.sources import fs

MANIFEST_SCHEMA = "uri string, path string, length bigint, error string"


def _arrow_uri(uri: str) -> str:
    """Hadoop's S3 connector schemes (s3a, s3n) name plain S3 for Arrow."""
    for scheme in ("s3a://", "s3n://"):
        if uri.startswith(scheme):
            return "s3://" + uri[len(scheme):]
    return uri


CHUNK = 8 * 1024 * 1024


def _open_source(uri: str):
    """A readable binary stream for a source URI (file, HTTP(S) or any
    filesystem Arrow knows)."""
    parsed = urllib.parse.urlparse(uri)
    if parsed.scheme in ("", "file"):
        return open(urllib.request.url2pathname(parsed.path), "rb")
    if parsed.scheme in ("http", "https", "ftp"):
        return urllib.request.urlopen(uri, timeout=60)
    from pyarrow import fs as pafs

    filesystem, path = pafs.FileSystem.from_uri(_arrow_uri(uri))
    return filesystem.open_input_stream(path)


def _target(dest_dir: str, name: str):
    from pyarrow import fs as pafs

    target_uri = f"{dest_dir.rstrip('/')}/{name}"
    if "://" in dest_dir and not dest_dir.startswith("file:"):
        filesystem, target = pafs.FileSystem.from_uri(_arrow_uri(target_uri))
    else:
        filesystem = pafs.LocalFileSystem()
        target = urllib.parse.urlparse(target_uri).path if dest_dir.startswith("file:") else target_uri
    return filesystem, target, target_uri


def _copy(uri: str, dest_dir: str, name: str) -> tuple[str | None, int]:
    """Stream one source into ``dest_dir/name`` in chunks, via a temporary
    name and a rename. Returns ``(stored URI or None when empty, length)``."""
    filesystem, target, target_uri = _target(dest_dir, name)
    parent = target.rsplit("/", 1)[0]
    filesystem.create_dir(parent, recursive=True)
    tmp = f"{parent}/.{name}.{uuid.uuid4().hex}.tmp"
    length = 0
    with _open_source(uri) as src:
        try:
            with filesystem.open_output_stream(tmp) as out:
                while True:
                    chunk = src.read(CHUNK)
                    if not chunk:
                        break
                    out.write(chunk)
                    length += len(chunk)
        except Exception:
            # Only the temporary file this call created is removed.
            filesystem.delete_file(tmp)
            raise
    if length == 0:
        filesystem.delete_file(tmp)
        return None, 0
    filesystem.move(tmp, target)
    return target_uri, length


def copy_files(spark: SparkSession, uris: list[str] | DataFrame, dest_dir: str) -> DataFrame:
    """Copy each source URI into ``dest_dir`` under a name of its own.

    The name is the source's base name after a digest of its URI, so equal base
    names do not clash and a rerun replaces its own copies.

    Returns the manifest ``(uri, path, length, error)``: ``path`` and
    ``length`` describe the stored copy, ``error`` why nothing was stored.
    """
    # A folder without a scheme is on Spark's default file system, not on each executor's disk.
    found = fs.qualified(spark, dest_dir)
    dest_dir = dest_dir if found.startswith("file:") else found
    if isinstance(uris, DataFrame):
        manifest = uris.selectExpr("CAST(uri AS STRING) AS uri")
    else:
        manifest = spark.createDataFrame([(u,) for u in uris], "uri string")
    n = max(1, len(uris)) if isinstance(uris, list) else None

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for uri in pdf["uri"].tolist():
                base = os.path.basename(urllib.parse.urlparse(uri).path) or "download"
                name = f"{hashlib.sha256(uri.encode()).hexdigest()[:16]}-{base}"
                try:
                    stored, length = _copy(uri, dest_dir, name)
                    if stored is None:
                        rows.append((uri, None, None, "empty download"))
                        continue
                    rows.append((uri, stored, length, None))
                except Exception as exc:
                    rows.append((uri, None, None, f"{type(exc).__name__}: {exc}"))
            yield pd.DataFrame(rows, columns=["uri", "path", "length", "error"]).astype(
                {"length": "Int64"})

    if n:
        manifest = manifest.repartition(n)
    return manifest.mapInPandas(run, MANIFEST_SCHEMA)
