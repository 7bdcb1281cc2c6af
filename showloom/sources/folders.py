"""File listing and path utilities for any file system that Spark can read."""

import logging
import os
import re
from collections.abc import Iterator
from contextlib import AbstractContextManager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from showloom.session import create_empty_df, session_defaults, create_summary_df

logger = logging.getLogger(__name__)

# Spark's readers skip files and folders whose names match this pattern.
_HIDDEN_FILE_PATTERN = r"\..*|_[^=]*|.*\._COPYING_"

# A folder, a glob pattern, or a list of files.
Location = str | list[str]


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit parallel file listing to one task per core instead of one per path."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    return session_defaults(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and folders that match a glob pattern."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    matches = path.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    ).globStatus(path)
    return [match.getPath().toString() for match in matches or ()]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    return bool(glob_paths(spark, escape_glob(path)))


def read_texts(spark: SparkSession, location: Location) -> DataFrame | None:
    """Recursively read each non-hidden file as one text row. Return None if the location does not exist."""
    try:
        return spark.read.text(location, wholetext=True, recursiveFileLookup=True)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def list_nonempty_files(spark: SparkSession, location: Location) -> DataFrame:
    """Recursively list the `path` of every non-empty, non-hidden file without opening it."""
    files_df = spark.read.format("binaryFile").load(location, recursiveFileLookup=True)
    return files_df.select(col("_metadata.file_path").alias("path"))


def list_empty_files(spark: SparkSession, pattern: str) -> DataFrame:
    """List the `path` of every non-hidden, zero-byte file under a folder or glob pattern.

    Spark's readers skip these files, so they are listed on the executors: first the matches, then their subfolders
    recursively. If Arrow cannot open the file system, log a warning and return an empty DataFrame.
    """
    if not (matches := glob_paths(spark, pattern)):
        return create_empty_df(spark, "path string")
    try:
        fs, root = resolve_filesystem(matches[0])
    except (OSError, pa.ArrowException) as error:
        logger.warning(
            "Files of zero bytes in %s will go unnoticed: %s", pattern, error
        )
        return create_empty_df(spark, "path string")
    prefix = matches[0].removesuffix(root)

    def scan_paths(paths_df: DataFrame, recursive: bool) -> DataFrame:
        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for entry in (
                entry
                for batch in batches
                for entry in fs.get_file_info(batch["path"].to_pylist())
            ):
                is_folder = entry.type == FileType.Directory
                file_infos = (
                    fs.get_file_info(FileSelector(entry.path, True, recursive))
                    if is_folder
                    else [entry]
                )
                paths = [
                    info.path
                    for info in file_infos
                    if (
                        info.size == 0
                        or info.type == FileType.Directory
                        and not recursive
                    )
                    and not any(
                        re.fullmatch(_HIDDEN_FILE_PATTERN, name)
                        for name in info.path[len(entry.path) :].split("/")
                    )
                ]
                output_paths = (
                    [quote(prefix + path, safe=":/@=") for path in paths]
                    if recursive
                    else paths
                )
                yield pa.record_batch({"path": pa.array(output_paths, pa.string())})

        return paths_df.mapInArrow(scan_partition, "path string")

    roots_df = create_summary_df(
        spark, [(match.removeprefix(prefix),) for match in matches], "path string"
    )
    children_df = scan_paths(roots_df, recursive=False).repartition(
        spark.sparkContext.defaultParallelism
    )
    return scan_paths(children_df, recursive=True)


def resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    """Resolve a Spark folder path or URI to an Arrow file system and path."""
    if ":/" not in folder:
        return FileSystem.from_uri(os.path.abspath(folder))
    return FileSystem.from_uri(quote(folder.replace("s3a://", "s3://", 1), safe=":/@"))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark treats the path literally."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)
