"""Stage tables that readers see whole: each write is a new version, put in force by one small file.

Layout of a table folder::

    versions/<version>/       the data files of one write
    in_force/<number>-<version>   empty files; the last one names the version to read

A write that stops part-way leaves the earlier version in force. Earlier versions stay readable
and are never removed here.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cohortrank.sources.tables import read_table_by_path


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def published_versions(spark: SparkSession, path: str) -> list[str]:
    """The versions ever put in force at ``path``, oldest first; empty if there is no such table."""
    folder, fs = _file_system(spark, f"{path.rstrip('/')}/in_force")
    if not fs.exists(folder):
        return []
    return [name.split("-", 1)[1] for name in sorted(f.getPath().getName() for f in fs.listStatus(folder))]


def publish(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the next version of the table at ``path``, put it in force and return it read back."""
    spark, root = df.sparkSession, path.rstrip("/")
    version = uuid.uuid4().hex[:12]
    df.write.parquet(f"{root}/versions/{version}")
    number = len(published_versions(spark, root))
    mark, fs = _file_system(spark, f"{root}/in_force/{number:09d}-{version}")
    fs.create(mark, False).close()
    return read_published(spark, root, version)


def read_published(spark: SparkSession, path: str, version: str | None = None) -> DataFrame:
    """The version in force, or an earlier one by name; raises if nothing was completely written."""
    versions = published_versions(spark, path)
    if not versions or (version or versions[-1]) not in versions:
        raise RuntimeError(f"stage table {path} is missing or was not completely written")
    return read_table_by_path(spark, f"{path.rstrip('/')}/versions/{version or versions[-1]}", fmt="parquet")


def read_stage_input(spark: SparkSession, path: str, fmt: str | None = None, text_columns=()) -> DataFrame:
    """A stage table by path: the version in force of a published one, else a plain Parquet or text table."""
    if published_versions(spark, path):
        return read_published(spark, path)
    return read_table_by_path(spark, path, fmt=fmt, text_columns=text_columns)
