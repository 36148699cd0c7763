"""Small file-system helpers over Hadoop's FileSystem API, so that they work on
any storage Spark can reach (local, HDFS, S3A, ...)."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme and host of the file system that Spark finds it on."""
    fs, jpath = _fs_and_path(spark, path)
    return str(fs.makeQualified(jpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it is missing)."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(jpath))


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def modification_times(spark: SparkSession, pattern: str) -> dict[str, int]:
    """When each file that matches a glob pattern was last written (milliseconds)."""
    fs, jpath = _fs_and_path(spark, pattern)
    return {str(s.getPath()): int(s.getModificationTime()) for s in fs.globStatus(jpath) or []}


def _write_new(spark: SparkSession, path: str, text: str) -> bool:
    """Create ``path`` with ``text`` via a temporary file and a rename that
    never replaces an existing file; False when ``path`` already exists."""
    fs, jpath = _fs_and_path(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(jpath) or not fs.rename(tmp, jpath):
        fs.delete(tmp, False)
        if not fs.exists(jpath):
            raise OSError(f"cannot create {path}")
        return False
    return True


POINTER_DIGITS = 10


def publish_pointer(spark: SparkSession, folder: str, text: str) -> str:
    """Add the next pointer file ``<folder>/<n>.json`` holding ``text``.

    Pointer files are written once and never replaced: a reader takes the
    highest number (:func:`read_pointer`) and always finds a complete file.
    """
    while True:
        names = [n for n in list_children(spark, folder) if n.endswith(".json") and n[:-5].isdigit()]
        following = max((int(n[:-5]) for n in names), default=0) + 1
        path = f"{folder.rstrip('/')}/{following:0{POINTER_DIGITS}d}.json"
        if _write_new(spark, path, text):
            return path


def read_pointer(spark: SparkSession, folder: str) -> str | None:
    """Text of the highest-numbered pointer file, or None when there is none."""
    names = [n for n in list_children(spark, folder) if n.endswith(".json") and n[:-5].isdigit()]
    if not names:
        return None
    return read_text(spark, f"{folder.rstrip('/')}/{max(names, key=lambda n: int(n[:-5]))}")
