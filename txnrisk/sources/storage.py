"""Helpers for the cluster's shared file system.

An output that replaces an earlier one is written as a new numbered version and committed with a
marker file once complete. Readers use the latest committed version, so they never see a partial
write, a failed run leaves the previous version current, and no output is ever deleted.
"""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from txnrisk.errors import ConfigurationError

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_PUBLISHED = "_PUBLISHED"
_VERSION = re.compile(r"version-(\d+)")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, making it the checkpoint folder if none is set.

    The folder must be configured except in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ConfigurationError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="txnrisk-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def resolve_run_folder(
    spark: SparkSession, job_name: str, output_dir: str | None = None
) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared folder."""
    return (
        output_dir
        or f"{get_shared_folder(spark)}/txnrisk/{job_name}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a temporary path under the shared folder and delete it on exit."""
    folder = resolve_run_folder(spark, purpose)
    try:
        yield folder
    finally:
        fs, path = _get_fs_and_path(spark, folder)
        fs.delete(path, True)


def qualify_uri(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of a location, so it resolves the same on every node."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.makeQualified(path).toUri().toASCIIString()


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path or glob pattern matches anything."""
    fs, path = _get_fs_and_path(spark, pattern)
    return bool(fs.exists(path) or fs.globStatus(path))


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted names in a folder that match a glob; empty if the folder is missing."""
    fs, path = _get_fs_and_path(spark, f"{folder}/{pattern}")
    return sorted(status.getPath().getName() for status in fs.globStatus(path))


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy the file at ``source`` to ``target``."""
    source_fs, source_path = _get_fs_and_path(spark, source)
    target_fs, target_path = _get_fs_and_path(spark, target)
    spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes(
        source_fs.open(source_path), target_fs.create(target_path), target_fs.getConf()
    )


@contextmanager
def new_version(
    spark: SparkSession, folder: str, retire_earlier: bool = True
) -> Iterator[str]:
    """Yield the path of the next version of ``folder``, and publish it if the block succeeds.

    Retired versions are kept but renamed with a leading underscore, which Spark and most other
    readers skip. This avoids duplicate rows when the whole folder is read.
    """
    previous_versions = _version_numbers(spark, folder)
    path = f"{folder}/{_version_name(max(previous_versions, default=0) + 1)}"
    yield path
    fs, marker = _get_fs_and_path(spark, f"{path}/{_PUBLISHED}")
    fs.create(marker).close()
    for name in map(_version_name, previous_versions if retire_earlier else ()):
        _rename(spark, f"{folder}/{name}", f"{folder}/_{name}")


@contextmanager
def whole_or_absent(spark: SparkSession, path: str) -> Iterator[str]:
    """Create ``path`` atomically: yield a hidden sibling staging path and rename it on success."""
    staging_path = f"{path.rpartition('/')[0]}/_attempt-{uuid.uuid4().hex}"
    yield staging_path
    _rename(spark, staging_path, path)


def current_version(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the latest published version of ``folder``, or None if there is none."""
    for number in sorted(_version_numbers(spark, folder), reverse=True):
        path = f"{folder}/{_version_name(number)}"
        if exists(spark, f"{path}/{_PUBLISHED}"):
            return path
    return None


def _version_numbers(spark: SparkSession, folder: str) -> list[int]:
    matches = map(_VERSION.fullmatch, list_names(spark, folder, "version-*"))
    return [int(match.group(1)) for match in matches if match]


def _version_name(number: int) -> str:
    return f"version-{number:06d}"


def _rename(spark: SparkSession, source: str, target: str) -> None:
    (fs, src), (_, dst) = _get_fs_and_path(spark, source), _get_fs_and_path(
        spark, target
    )
    if fs.exists(dst) or not fs.rename(src, dst):
        raise OSError(f"Could not rename {source} to {target}")


def _get_fs_and_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
