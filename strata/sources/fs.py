"""File-system calls the DataFrame writer cannot make: list, rename, exists.

They go through the Hadoop FileSystem of the session, so the same code works
on local disk, HDFS or an object store.  Only metadata moves; data never
passes through the Python process.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return p.getFileSystem(conf), p, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def make_dir(spark: SparkSession, folder: str) -> None:
    fs, p, _ = _fs(spark, folder)
    fs.mkdirs(p)


def list_dirs(spark: SparkSession, folder: str) -> list[str]:
    fs, p, _ = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move a file or folder into place, creating the parent folder."""
    fs, s, jvm = _fs(spark, src)
    d = jvm.org.apache.hadoop.fs.Path(dst)
    fs.mkdirs(d.getParent())
    if fs.exists(d):  # a rename would move the folder inside it
        raise FileExistsError(dst)
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this run created itself."""
    fs, p, _ = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified form of a path, as Spark reports it in file metadata."""
    fs, p, _ = _fs(spark, path)
    return fs.makeQualified(p).toString()
