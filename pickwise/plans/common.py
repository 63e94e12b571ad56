"""Shared plumbing of the jobs: table access, the store view and writing outputs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pickwise.operators.store import player_season_view
from pickwise.session import new_run_dir
from pickwise.sources.tables import Tables


def tables(spark: SparkSession, tables_dir: str | Tables) -> Tables:
    """The tables of a folder. Jobs also take ``Tables`` in its place, to read what another job has written."""
    return tables_dir if isinstance(tables_dir, Tables) else Tables(spark, tables_dir)


def view(t: Tables) -> DataFrame:
    return player_season_view(t.players, t.player_stats, t.fantasy_scores)


def output_dir(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return out_dir or new_run_dir(spark, job)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_read(spark: SparkSession, df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Writes ``df`` and returns the written table with the original columns, also if it has no rows."""
    cols = df.columns
    write_table(df, path, partition_by)
    return spark.read.schema(df.schema).parquet(path).select(*cols)


def sub(path: str, name: str) -> str:
    return os.path.join(path, name)
