"""Hadoop FileSystem helpers for inspecting and renaming paths on any file system that the session can access."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.isDirectory(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a directory's entries, or an empty list if it doesn't exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Join the paths in the JVM, since fetching them individually takes several Py4J calls each.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    joined_paths = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
    return [path.rpartition("/")[2] for path in joined_paths.split("\0") if path]


def get_modification_time(spark: SparkSession, path: str) -> int:
    """Return a file's modification time in milliseconds since the Unix epoch."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


def get_size_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, hadoop_path = _resolve(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def count_files(spark: SparkSession, folder: str) -> int:
    fs, hadoop_path = _resolve(spark, folder)
    return fs.getContentSummary(hadoop_path).getFileCount()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not already exist."""
    fs, target_path = _resolve(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(_resolve(spark, source)[1], target_path):
        raise OSError(f"Can't rename {source} to {target}")


def create_empty_file(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve(spark, path)
    fs.create(hadoop_path, False).close()
