"""Path and file utilities backed by the same Hadoop file systems that Spark reads from."""

import re
from contextlib import closing

from pyspark.sql import SparkSession

# File name prefixes that Spark's file sources ignore.
HIDDEN_PREFIXES = ("_", ".")
# By default a stream ignores files over a week older than its newest one, which can drop late-arriving files.
UNLIMITED_FILE_AGE = "36500d"


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob characters so Spark reads the path literally. Unescaped, ``[Archived]`` is a character class."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def as_glob(path: str) -> str:
    """Return a glob matching only this path. Unlike a plain path, streams accept it for a file or a missing folder."""
    parent, name = path.rsplit("/", 1)
    return f"{escape_glob(parent)}/{{{escape_glob(name)}}}"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as Spark's file sources report it."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or folder exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """List the names of a folder's direct children, including the empty and hidden files that Spark's sources skip."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.isDirectory(hadoop_path):
        return []
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.listStatus(hadoop_path)
    )
    # Transfer a single string to avoid several Py4J calls per path.
    joined_paths = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
    return sorted(path.rsplit("/", 1)[-1] for path in joined_paths.split("\0") if path)


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a new file, failing if it already exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(content)


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file, even if its name has special characters. The target must not exist."""
    hadoop, (file_system, hadoop_path) = (
        spark._jvm.org.apache.hadoop,
        resolve_hadoop_path(spark, source),
    )
    # LocalFileSystem cannot build a checksum path for a name with a colon; the raw file system skips checksums.
    source_fs = (
        file_system.getRawFileSystem() if source.startswith("file:") else file_system
    )
    hadoop.fs.FileUtil.copy(
        source_fs,
        hadoop_path,
        *resolve_hadoop_path(spark, target),
        False,
        False,
        file_system.getConf(),
    )
