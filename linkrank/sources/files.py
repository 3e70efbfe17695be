"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.functions import bit_xor, xxhash64


def _resolve_hadoop_path(spark: SparkSession, path: str):
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def require_absent(spark: SparkSession, *paths: str | None) -> None:
    """Raise ``FileExistsError`` if any output path already exists, so that jobs fail fast."""
    for path in paths:
        if path is not None and exists(spark, path):
            raise FileExistsError(f"output path already exists: {path}")


def list_directory(spark: SparkSession, path: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def create_marker(spark: SparkSession, path: str) -> None:
    """Create a marker file, failing if it exists. It is empty to rule out partial writes."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()


def publish(spark: SparkSession, staging_path: str, target: str) -> None:
    """Rename a completed staging directory to ``target``, which must not exist."""
    require_absent(spark, target)
    fs, source = _resolve_hadoop_path(spark, staging_path)
    if not fs.rename(source, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not rename {staging_path} to {target}")


@contextmanager
def staged(spark: SparkSession, *targets: str | None) -> Iterator[list[str | None]]:
    """Yield staging paths and rename them to the new directories ``targets`` on success.

    If the block fails, no target is created, so the job can be rerun. Partial output remains next
    to the targets with an ``.unfinished-<uuid>`` suffix. A target of ``None`` is skipped.
    """
    require_absent(spark, *targets)
    suffix = f".unfinished-{uuid.uuid4().hex}"
    staging_paths = [
        None if target is None else target.rstrip("/") + suffix for target in targets
    ]
    yield staging_paths
    require_absent(spark, *targets)
    for staging_path, target in zip(staging_paths, targets):
        if target is not None:
            publish(spark, staging_path, target)


def fingerprint(spark: SparkSession, path: str) -> str:
    """Hash the file paths, sizes and modification times for a file, directory or glob."""
    files_df = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    digest = files_df.agg(
        bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()[0]
    return f"{(digest or 0) % 2**64:016x}"


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete ``path``. Callers pass only paths they created earlier in this run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)
