"""Helpers for keeping intermediate results on shared storage, where they survive executor loss.

All intermediate data is stored under ``spark.checkpoint.dir``. Paths are handled by the Hadoop FileSystem API, so
they can be local paths, HDFS paths or object store URIs.
"""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Entries left by a complete or partial Spark write: part files, staging directories and partition directories.
SPARK_OUTPUT_PATTERN = re.compile(r"part-.*|_temporary|\.spark-staging.*|.+=.*")


class FileInfo(NamedTuple):
    """File metadata. ``modified`` is in UTC."""

    path: str
    size: int
    modified: datetime

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def is_hidden(self) -> bool:
        """Whether Spark's readers skip the file because of its name."""
        return self.name.startswith(".") or (
            self.name.startswith("_") and "=" not in self.name
        )


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether tasks run in the driver JVM and therefore share its memory and local disk."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Falls back to a temporary directory only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="tablewright-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def make_unique_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def make_session_temp_path(spark: SparkSession, label: str) -> str:
    """Return a temporary path for data that lazy DataFrames may read later. It is deleted on application exit."""
    parent = make_unique_path(spark, label)
    file_system, path = _resolve_hadoop_path(spark, parent)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return f"{parent}/data"


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a temporary directory path and delete the directory when the context exits."""
    folder = make_unique_path(spark, label)
    try:
        yield folder
    finally:
        file_system, path = _resolve_hadoop_path(spark, folder)
        file_system.delete(path, True)


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and truncate its lineage, preserving partitions and the row order within them."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's entries, or an empty list if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def list_files(spark: SparkSession, location: str) -> list[FileInfo]:
    """List files matching a path or glob, or directly inside matching directories, including hidden and empty files."""
    file_system, pattern = _resolve_hadoop_path(spark, location)
    matches = file_system.globStatus(pattern)
    if not matches:
        raise FileNotFoundError(f"There is nothing at {location}")

    def to_file_info(status) -> FileInfo:
        modified = datetime(1970, 1, 1) + timedelta(
            milliseconds=status.getModificationTime()
        )
        return FileInfo(status.getPath().toString(), status.getLen(), modified)

    return [
        to_file_info(status)
        for match in matches
        for status in file_system.listStatus(match.getPath())
        if status.isFile()
    ]


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file to a path that does not exist yet."""
    sc = spark.sparkContext
    delete_source = False
    overwrite = False
    path_args = *_resolve_hadoop_path(spark, source), *_resolve_hadoop_path(
        spark, target
    )
    sc._jvm.org.apache.hadoop.fs.FileUtil.copy(
        *path_args, delete_source, overwrite, sc._jsc.hadoopConfiguration()
    )


def first_line(spark: SparkSession, location: str) -> str | None:
    """Return the first non-blank line of a possibly compressed text file without reading the rest."""
    sc, (file_system, path) = spark.sparkContext, _resolve_hadoop_path(spark, location)
    codec_factory = getattr(
        sc._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )
    codec = codec_factory(sc._jsc.hadoopConfiguration()).getCodec(path)
    with closing(
        codec.createInputStream(file_system.open(path))
        if codec
        else file_system.open(path)
    ) as stream:
        reader = getattr(sc._jvm, "java.io.InputStreamReader")(stream, "UTF-8")
        lines = iter(getattr(sc._jvm, "java.io.BufferedReader")(reader).readLine, None)
        return next((line for line in lines if line.strip()), None)


def is_parquet_path(spark: SparkSession, location: str) -> bool:
    """Return whether a path ends in ``.parquet`` or is a directory containing ``*.parquet`` files."""
    if location.rstrip("/").endswith(".parquet"):
        return True
    file_system, pattern = _resolve_hadoop_path(spark, f"{location}/*.parquet")
    return bool(file_system.globStatus(pattern))


def write_marker(spark: SparkSession, location: str, text: str = "") -> None:
    """Create or overwrite a marker file that records progress."""
    file_system, path = _resolve_hadoop_path(spark, location)
    with closing(file_system.create(path, True)) as stream:
        stream.write(text.encode())


def read_marker(spark: SparkSession, location: str) -> str | None:
    file_system, path = _resolve_hadoop_path(spark, location)
    if not file_system.exists(path):
        return None
    with closing(file_system.open(path)) as stream:
        return stream.readAllBytes().decode()


def require_disjoint_paths(
    spark: SparkSession, source: DataFrame | str, target: str
) -> None:
    """Raise ValueError if the output would overwrite an input path or glob, or be read as input by the next run."""
    if isinstance(source, DataFrame):
        return
    source_parts, target_parts = (
        _qualify_path(spark, location).split("/") for location in (source, target)
    )
    glob = spark.sparkContext._jvm.org.apache.hadoop.fs.GlobPattern
    if all(
        pattern == part or glob(pattern).matches(part)
        for pattern, part in zip(source_parts, target_parts)
    ):
        raise ValueError(
            f"The output {target} and the input {source} must not contain each other"
        )


def require_safe_overwrite(spark: SparkSession, folder: str) -> None:
    """Raise FileExistsError if ``folder`` is non-empty and is not the output of a previous Spark write.

    This prevents data loss from overwriting a mistyped path.
    """
    if exists(spark, f"{folder}/_SUCCESS"):
        return
    unexpected_names = [
        name
        for name in list_names(spark, folder)
        if not SPARK_OUTPUT_PATTERN.fullmatch(name)
    ]
    if unexpected_names:
        raise FileExistsError(
            f"{folder} is not the output of an earlier run: it holds {unexpected_names[0]}"
        )


def _qualify_path(spark: SparkSession, location: str) -> str:
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString().rstrip("/")


def _resolve_hadoop_path(spark: SparkSession, location: str):
    sc = spark.sparkContext
    path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(sc._jsc.hadoopConfiguration()), path
