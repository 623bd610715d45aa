"""Atomic, versioned outputs in plain directories.

Every run writes a new ``version=N`` subdirectory and adds an empty commit marker as its final step.
Readers see only committed versions, so a rerun supersedes the previous output, an interrupted run leaves
it readable, and no data is ever overwritten or deleted.

A directory with several versions also has a hint file with a recent version number. The search for the latest
version starts there, so its cost does not grow with the version count. A stale or missing hint is harmless.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, suppress
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from forecourt.runtime import run_in_parallel, materialize, new_scratch_path
from forecourt.sources import folders

MANIFEST = "current.json"

_DEFAULT_TABLE_NAME = "rows"
_VERSION_HINT = "_recent_version"


def number_of(path: str) -> int:
    """Parse the number from a path with a suffix such as ``version=7``."""
    return int(path.rpartition("=")[2])


def is_committed(spark: SparkSession, folder: str, version: int) -> bool:
    """Return whether the given version of ``folder`` has been committed."""
    return folders.exists(spark, f"{folder}/version={version}/_COMMITTED")


def get_last_committed_version(spark: SparkSession, folder: str) -> int:
    """Return the last committed version number in ``folder``, or 0 if there is none."""
    return next(map(number_of, iter_committed_paths(spark, folder)), 0)


def _get_last_claimed_version(spark: SparkSession, folder: str) -> int:
    version = None
    if folders.exists(spark, f"{folder}/{_VERSION_HINT}"):
        # The hint is overwritten in place, so a concurrent reader or restarted job may see a partial write.
        with suppress(ValueError, Py4JJavaError):
            version = folders.read_json(spark, f"{folder}/{_VERSION_HINT}")["version"]
    if version is None:
        return max(
            map(number_of, folders.glob(spark, f"{folder}/version=*")), default=0
        )
    while folders.exists(spark, f"{folder}/version={version + 1}"):
        version += 1
    return version


def iter_committed_paths(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the paths of the committed versions in ``folder``, newest first."""
    for version in range(_get_last_claimed_version(spark, folder), 0, -1):
        if is_committed(spark, folder, version):
            yield f"{folder}/version={version}"


def get_latest_version_path(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified path of the latest committed version in ``folder``."""
    for path in iter_committed_paths(spark, folder):
        return folders.qualify_path(spark, path)
    raise FileNotFoundError(f"Nothing has been published in {folder}.")


@contextmanager
def publishing(spark: SparkSession, folder: str | None) -> Iterator[str]:
    """Yield the path of a new version, and commit it if the block exits without an error.

    Without a ``folder``, the output goes to the shared scratch space.
    """
    folder = folder or new_scratch_path(spark)
    version = _get_last_claimed_version(spark, folder) + 1
    while not folders.create_marker(spark, f"{folder}/version={version}/_CLAIMED"):
        version += 1
    path = f"{folder}/version={version}"
    yield path
    folders.create_marker(spark, f"{path}/_COMMITTED")
    if version > 1:
        folders.write_json(
            spark, f"{folder}/{_VERSION_HINT}", {"version": version}, update=True
        )


@contextmanager
def exporting(
    spark: SparkSession, folder: str | None, names: Sequence[str]
) -> Iterator[str]:
    """Publish a version like :func:`publishing`, then write a manifest for external consumers.

    Once the version is committed, ``current.json`` lists its part files for each of ``names``, with
    paths relative to ``folder``.
    """
    with publishing(spark, folder) as path:
        yield path
    folder, _, version_dir = path.rpartition("/")
    part_files = {
        name: sorted(folders.glob(spark, f"{path}/{name}/part-*")) for name in names
    }
    manifest = {
        name: [
            f"{version_dir}/{name}/{file.rpartition('/')[2]}"
            for file in part_files[name]
        ]
        for name in names
    }
    folders.write_json(spark, f"{folder}/{MANIFEST}", manifest, update=True)


def publish_tables(folder: str | None, **tables: DataFrame) -> dict[str, DataFrame]:
    """Publish named Parquet tables atomically as one version, and return DataFrames backed by the written files."""
    spark = next(iter(tables.values())).sparkSession
    with publishing(spark, folder) as path:
        written_dfs = run_in_parallel(
            spark, lambda name: materialize(tables[name], f"{path}/{name}"), tables
        )
    return dict(zip(tables, written_dfs))


def publish_table(folder: str | None, name: str, df: DataFrame) -> DataFrame:
    """Publish one Parquet table and return a DataFrame backed by the written files."""
    return publish_tables(folder, **{name: df})[name]


def publish_json(
    spark: SparkSession, folder: str | None, name: str, content: Any
) -> None:
    """Publish one small JSON file."""
    with publishing(spark, folder) as path:
        folders.write_json(spark, f"{path}/{name}", content)


def read_published(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from the latest committed version in ``folder``."""
    return spark.read.parquet(f"{get_latest_version_path(spark, folder)}/{name}")


def get_or_publish_table(
    spark: SparkSession, folder: str, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Return the table in ``folder``, building and publishing it only if no committed version exists."""
    if get_last_committed_version(spark, folder):
        return read_published(spark, folder, _DEFAULT_TABLE_NAME)
    return publish_table(folder, _DEFAULT_TABLE_NAME, build_df())


def get_or_publish_settings(spark: SparkSession, folder: str, settings: Any) -> Any:
    """Return the settings stored in ``folder``, publishing ``settings`` first if there are none."""
    if not get_last_committed_version(spark, folder):
        publish_json(spark, folder, "settings.json", settings)
    return read_settings(spark, folder)


def read_settings(spark: SparkSession, folder: str) -> Any:
    """Return the settings stored by :func:`get_or_publish_settings`, or ``None`` if there are none."""
    version = get_last_committed_version(spark, folder)
    return (
        folders.read_json(spark, f"{folder}/version={version}/settings.json")
        if version
        else None
    )
