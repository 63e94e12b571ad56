"""Reading the stored and landed tables.

Each table is one Parquet dataset named ``<name>.parquet`` under a folder.
Parquet carries its own schema, so nothing is inferred; scans stay lazy so
Catalyst can prune columns and push filters into them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

STORE_TABLES = ["players", "player_stats", "fantasy_scores", "draft_history", "model_registry"]
LANDED_TABLES = ["roster_feed", "standings_feed", "draft_feed", "athlete_directory", "choices"]


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def _storage(spark: SparkSession, path: str):
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on the storage that its path names, local or not."""
    storage, found = _storage(spark, path)
    return storage.exists(found)


def path_is_file(spark: SparkSession, path: str) -> bool:
    """Whether a path names a single file, on whatever storage."""
    storage, found = _storage(spark, path)
    return storage.exists(found) and storage.getFileStatus(found).isFile()


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, folder).players``."""

    def __init__(self, spark: SparkSession, folder: str, replaced: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder
        self._replaced = replaced or {}

    def replacing(self, **frames: DataFrame) -> Tables:
        """The same tables with some of them replaced, such as by what another job has written."""
        return Tables(self.spark, self.folder, self._replaced | frames)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name in self._replaced:
            return self._replaced[name]
        return read_table(self.spark, self.folder, name)
