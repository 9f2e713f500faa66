"""Manage output folders on any file system that Spark supports.

Each output is written to a staging folder and moved to its destination once complete, so a failed
job leaves the last successful output intact. Nothing is deleted: replaced outputs and incomplete
staging folders stay in the sibling ``_versions`` folder, and retention is left to the output's owner.
"""

import uuid
from collections.abc import Callable, Mapping
from contextlib import ExitStack, closing
from datetime import datetime, timezone
from functools import partial

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from cartway.workspace import run_concurrently

COMMIT_MARKER = "_SUCCESS"
VERSIONS_FOLDER = "_versions"
_TEMPORARY_FOLDER = "_temporary"


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """List the names in a folder. A file returns its own name, and a missing path an empty list."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of a folder in bytes."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def get_glob_size_bytes(spark: SparkSession, pattern: str) -> int:
    """Return the total size in bytes of the files and folders matching a glob pattern, or 0 if none match."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    matches = file_system.globStatus(hadoop_path) or []
    return sum(
        file_system.getContentSummary(match.getPath()).getLength() for match in matches
    )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file, such as a job's settings. Fails if the file already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def is_committed(spark: SparkSession, path: str) -> bool:
    """Return whether the folder has the commit marker of a completed Spark write."""
    return exists(spark, f"{path}/{COMMIT_MARKER}")


def is_partially_written(spark: SparkSession, path: str) -> bool:
    """Return whether a Spark write to this folder has started but not committed."""
    return exists(spark, f"{path}/{_TEMPORARY_FOLDER}") and not is_committed(
        spark, path
    )


def publish(spark: SparkSession, write_fn: Callable[..., object], *paths: str) -> None:
    """Call ``write_fn`` with one staging folder for each of the ``paths``, then move them all into place.

    All previous outputs are archived before the first new one appears, so versions never mix.
    If a move fails, the earlier moves are rolled back. Raises ``FileExistsError`` if a path contains
    anything other than a previous output.
    """
    for path in paths:
        is_output = is_committed(spark, path) or is_partially_written(spark, path)
        if not is_output and not all(
            name.startswith("part-") for name in list_names(spark, path)
        ):
            raise FileExistsError(
                f"{path} holds files that no earlier run wrote; not replacing them"
            )
    run_id = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    versions = {path: _version_path(spark, path, run_id) for path in paths}
    write_fn(*[f"{version}-draft" for version in versions.values()])
    archive_moves = [
        (path, f"{version}-replaced")
        for path, version in versions.items()
        if exists(spark, path)
    ]
    publish_moves = [(f"{version}-draft", path) for path, version in versions.items()]
    with ExitStack() as rollback:
        for source, target in archive_moves + publish_moves:
            _move(spark, source, target)
            rollback.callback(_move, spark, target, source)
        rollback.pop_all()


def _version_path(spark: SparkSession, path: str, run_id: str) -> str:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    qualified_path = file_system.makeQualified(hadoop_path)
    return f"{qualified_path.getParent().toString()}/{VERSIONS_FOLDER}/{qualified_path.getName()}-{run_id}"


def _move(spark: SparkSession, source: str, target: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, source)
    if exists(spark, target) or not file_system.rename(
        hadoop_path, _resolve_hadoop_path(spark, target)[1]
    ):
        raise OSError(f"Could not move {source} to {target}")


def writer_with_commit_marker(df: DataFrame) -> DataFrameWriter:
    """Return a writer that creates the ``_SUCCESS`` marker regardless of the session configuration."""
    return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")


def publish_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads from it."""
    publish(
        df.sparkSession,
        writer_with_commit_marker(df).partitionBy(*partition_by).parquet,
        path,
    )
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def publish_tables(
    spark: SparkSession, folder: str, builders: Mapping[str, Callable[[], DataFrame]]
) -> dict[str, DataFrame]:
    """Build and publish several tables concurrently, each under its name in ``folder``."""

    def build_and_publish(name: str) -> DataFrame:
        return publish_table(builders[name](), f"{folder}/{name}")

    return dict(
        zip(
            builders,
            run_concurrently(
                spark, *[partial(build_and_publish, name) for name in builders]
            ),
        )
    )
