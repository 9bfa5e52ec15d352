"""Row numbering in a global order without a single-task window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.session import materialize


def number_rows(df: DataFrame, group_cols: list[str], order_cols: list[str], name: str = "seq") -> DataFrame:
    """Add ``name``, 1, 2, ... within each group in ``order_cols`` order.

    Rows are range-partitioned on the group and order columns and sorted
    inside each partition, so a large group spans many tasks. Each row's
    position inside its partition comes from ``monotonically_increasing_id``;
    the per-(group, partition) counts, one row each, give the offsets. The
    sorted rows are checkpointed so both passes see the same ids.
    """
    keys = group_cols + order_cols
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_rows = materialize(
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    runs = sorted_rows.groupBy(*group_cols, "_pid").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")
    )
    before = F.sum("_n").over(
        Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = runs.withColumn("_before", F.coalesce(before, F.lit(0)))
    numbered = sorted_rows.join(offsets.drop("_n"), group_cols + ["_pid"], "inner")
    return numbered.withColumn(
        name, (F.col("_before") + F.col("_mid") - F.col("_first") + 1).cast("int")
    ).drop("_pid", "_mid", "_first", "_before")
