"""Helpers for custom-format files that tasks write directly to shared storage.

Each task attempt writes to unique file names. The names reported by successful attempts are committed to the
directory's *manifest* with a regular Spark write, so files from failed or duplicate attempts are never read.
"""

from __future__ import annotations

import re
import uuid

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from orderloom.llm.tasks import choose_task_count
from orderloom.sources.folders import Folder

_MANIFEST_NAME = "manifest"


def create_output_dir(spark: SparkSession, path: str) -> str:
    """Create the directory if needed and return its URI. Raise if it already contains a committed write."""
    folder = Folder(spark, str(path))
    if folder.holds(f"{_MANIFEST_NAME}/_SUCCESS"):
        raise FileExistsError(f"{path} has been written already")
    folder.create()
    return folder.uri()


def create_file(
    dir_uri: str, file_index: int, suffix: str
) -> tuple[str, pa.NativeFile]:
    """Create a part file in ``dir_uri`` and return its name and stream. Names sort by partition id, then file index."""
    name = f"part-{TaskContext.get().partitionId():07d}-{file_index:05d}-{uuid.uuid4().hex[:12]}{suffix}"
    fs, path = _resolve_filesystem(f"{dir_uri}/{name}")
    return name, fs.open_output_stream(path, compression=None, buffer_size=1 << 20)


def open_file(uri: str) -> pa.NativeFile:
    fs, path = _resolve_filesystem(uri)
    return fs.open_input_stream(path, compression=None)


def write_manifest(files: DataFrame, dir_uri: str) -> None:
    """Write ``files`` as the manifest, which triggers its tasks. Each row has a file's ``name`` and any metadata."""
    files.write.mode("append").parquet(f"{dir_uri}/{_MANIFEST_NAME}")


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory's manifest of committed files and add a ``uri`` column."""
    folder = Folder(spark, str(path))
    if not folder.holds(f"{_MANIFEST_NAME}/_SUCCESS"):
        raise FileNotFoundError(f"{path} holds no finished write")
    return spark.read.parquet(f"{path}/{_MANIFEST_NAME}").withColumn(
        "uri", concat(lit(f"{folder.uri()}/"), "name")
    )


def spread(files: DataFrame) -> DataFrame:
    """Repartition the file list, since each row represents far more work than its size suggests to Spark."""
    return files.repartitionByRange(
        choose_task_count(files.sparkSession, files.count()), "uri"
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
