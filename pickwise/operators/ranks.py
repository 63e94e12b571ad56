"""Row numbers within groups that may be huge.

``row_number()`` over ``Window.partitionBy(group)`` sorts each group inside a
single task, so one very large group (a user with a third of all rows) would
land on one executor. ``group_row_number`` instead range-partitions the rows
by (group, order), which spreads a large group over many tasks, numbers rows
inside each partition, and adds the counts of the group's rows in earlier
partitions. Only a small table of per-(group, partition) counts is windowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pickwise.session import work_area


def group_row_number(
    df: DataFrame, group: list[str], order: list[Column | str], out: str = "row_number", partitions: int | None = None
) -> DataFrame:
    """1-based position of each row within its group by ``order`` (which must be a total order).

    The numbered rows are checkpointed to the session's checkpoint folder, so
    recomputation after a lost executor cannot renumber them.
    """
    spark = df.sparkSession
    work_area(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g) for g in group] + [F.col(o) if isinstance(o, str) else o for o in order]
    sorted_rows = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    numbered = sorted_rows.withColumn("_part", F.spark_partition_id()).withColumn(
        "_seq", F.monotonically_increasing_id()
    ).checkpoint()
    counts = numbered.groupBy(*group, "_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first"))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    j = numbered.join(offsets.select(*group, "_part", "_before", "_first"), [*group, "_part"])
    return j.withColumn(out, (F.col("_before") + F.col("_seq") - F.col("_first") + 1).cast("long")).drop(
        "_part", "_seq", "_before", "_first"
    )
