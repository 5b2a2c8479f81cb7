"""File utilities built on the Hadoop FileSystem API, so that any path can be on HDFS or an object store."""

import uuid
from datetime import UTC, datetime

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Compression codec for stored tables.
COMPRESSION = "zstd"

# Dictionary encoding for high-precision decimals requires the Parquet v2 writer.
AMOUNT_WRITE_OPTIONS = {"compression": COMPRESSION, "parquet.writer.version": "v2"}


def generate_sortable_id() -> str:
    """Generate a unique id that sorts by creation time."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write text to a new file; fail if it already exists."""
    fs, hadoop_path = locate(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder; fail if the target already exists."""
    fs, source = locate(spark, path)
    _, target = locate(spark, new_path)
    if fs.exists(target):
        raise FileExistsError(
            f"{new_path} exists: is another job writing to the same place?"
        )
    if not (fs.mkdirs(target.getParent()) and fs.rename(source, target)):
        raise OSError(f"cannot rename {path} to {new_path}")


def read_latest_version(spark: SparkSession, folder: str) -> str | None:
    """Read the latest text written to a folder by `add_version`, or return None if there is none."""
    versions = list_child_names(spark, f"{folder}/versions")
    return read_text(spark, f"{folder}/versions/{versions[-1]}") if versions else None


def add_version(spark: SparkSession, folder: str, text: str) -> None:
    """Atomically write `text` as the folder's next version."""
    versions = list_child_names(spark, f"{folder}/versions")
    staging_path = f"{folder}/drafts/{generate_sortable_id()}"
    write_text(spark, staging_path, text)
    rename(
        spark,
        staging_path,
        f"{folder}/versions/{int(versions[-1]) + 1 if versions else 1:010}",
    )


def locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )
