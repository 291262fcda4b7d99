"""File and directory utilities for any Hadoop-compatible file system."""

import logging
import re
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, closing
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from closewatch.session import session_setting, generate_unique_id

log = logging.getLogger(__name__)


def resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def local_path(spark: SparkSession, path: str) -> str | None:
    """Return the OS path for `path`, or None if it is not on a local or mounted disk."""
    fs, hadoop_path = resolve(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def children(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, excluding those Spark treats as hidden."""
    fs, hadoop_path = resolve(spark, path)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap file listing parallelism. By default, Spark runs one task per directory."""
    conf_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    return session_setting(spark, conf_key, spark.sparkContext.defaultParallelism)


def list_file_fingerprints(
    spark: SparkSession, paths: Sequence[str], pattern: str = "*"
) -> dict[str, str]:
    """Map each file URI at or under `paths` to its size and mtime, without opening the files."""
    if not paths:
        return {}
    with limit_listing_parallelism(spark):
        reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter=pattern)
        files_df = reader.load(list(paths), "binaryFile")
    fingerprint_expr = "concat(length, '@', unix_millis(modificationTime))"
    return dict(files_df.selectExpr("_metadata.file_path", fingerprint_expr).collect())


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = resolve(spark, path)
    fs.mkdirs(hadoop_path)


def literal_path(uri: str) -> str:
    """Decode a file URI reported by Spark and escape glob characters to match only that file."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(uri))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small new file without starting a Spark job."""
    fs, hadoop_path = resolve(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = resolve(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def publish_atomically(
    spark: SparkSession,
    path: str,
    write: Callable[[str], None],
    unless_empty: bool = False,
) -> bool:
    """Atomically publish a new directory at `path` and return whether it was published.

    `write` populates a hidden sibling directory, which is then renamed to `path`. Spark's own
    commit moves files one at a time, so a failure mid-commit would expose partial output.
    """
    fs, target = resolve(spark, path)
    if fs.exists(target):
        raise FileExistsError(f"{path} exists already")
    temp_dir = f"{target.getParent().toString()}/_pending-{generate_unique_id()}"
    write(temp_dir)
    if unless_empty and not children(spark, temp_dir):
        fs.delete(resolve(spark, temp_dir)[1], True)
        return False
    if fs.exists(target) or not fs.rename(resolve(spark, temp_dir)[1], target):
        raise OSError(f"could not publish {temp_dir} as {path}")
    log.debug("published %s", path)
    return True
