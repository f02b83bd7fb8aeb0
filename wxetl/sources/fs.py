"""Small file-system operations on whatever storage the Spark session is configured for.

These go through Hadoop's FileSystem API of the session, so the same code works on
local disks, HDFS and object stores. Only metadata-sized work happens here (existence
tests, listings, renames, marker files); data always moves through Spark tasks.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def size(spark: SparkSession, path: str) -> int:
    fs, p = _fs_and_path(spark, path)
    return int(fs.getFileStatus(p).getLen())


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly inside a folder; empty when it does not exist."""
    fs, p = _fs_and_path(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def fingerprint(spark: SparkSession, folder: str) -> tuple[tuple[str, int, int], ...]:
    """Name, size and time of change of the files in a folder and in the folders inside it."""
    fs, p = _fs_and_path(spark, folder)
    if not fs.exists(p):
        return ()
    found = []
    for entry in fs.listStatus(p):
        for status in fs.listStatus(entry.getPath()) if entry.isDirectory() else [entry]:
            found.append((str(status.getPath()), int(status.getLen()), int(status.getModificationTime())))
    return tuple(sorted(found))


def mkdirs(spark: SparkSession, folder: str) -> None:
    fs, p = _fs_and_path(spark, folder)
    fs.mkdirs(p)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a new small file; fails if it exists."""
    fs, p = _fs_and_path(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def create_text(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small file in one call that fails if the name is taken; False if it is."""
    try:
        write_text(spark, path, text)
    except Py4JJavaError as error:
        if "FileAlreadyExistsException" in str(error.java_exception.getClass().getName()):
            return False
        raise
    return True


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs_and_path(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def rename(spark: SparkSession, source: str, target: str) -> bool:
    """Move a file to a name that must not exist yet; returns False if it does."""
    fs, src = _fs_and_path(spark, source)
    _, dst = _fs_and_path(spark, target)
    if fs.exists(dst):
        return False
    return bool(fs.rename(src, dst))


def qualify(spark: SparkSession, path: str) -> str:
    """Fully qualified form of a path (with its scheme)."""
    fs, p = _fs_and_path(spark, path)
    return str(fs.makeQualified(p).toString())
