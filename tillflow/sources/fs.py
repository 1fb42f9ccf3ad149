"""Small file-system helpers through Hadoop's FileSystem API.

Going through the JVM keeps these working for any path scheme the cluster
supports (local, HDFS, object stores), not just the driver's local disk.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, hpath = _fs_and_path(spark, path)
    fs.mkdirs(hpath)


def list_dir(spark: SparkSession, path: str) -> list[tuple[str, bool]]:
    """(name, is_directory) of the direct children of a folder; [] if absent."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [(st.getPath().getName(), bool(st.isDirectory())) for st in fs.listStatus(hpath)]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, replacing any earlier one."""
    fs, hpath = _fs_and_path(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath)
    try:
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, hsrc = _fs_and_path(spark, src)
    jvm = spark.sparkContext._jvm
    return bool(fs.rename(hsrc, jvm.org.apache.hadoop.fs.Path(dst)))


def delete(spark: SparkSession, path: str) -> None:
    """Remove a path this library created itself in the same run."""
    fs, hpath = _fs_and_path(spark, path)
    fs.delete(hpath, True)


def set_modified(spark: SparkSession, path: str, epoch_ms: int) -> None:
    """Set a file's modification time (file stream sources read oldest first)."""
    fs, hpath = _fs_and_path(spark, path)
    fs.setTimes(hpath, epoch_ms, -1)
