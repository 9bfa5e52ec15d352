"""Tables that a stream keeps current from the partial results of its batches.

Each micro-batch writes the partial result of its own rows under its batch id. A batch
replayed after a failure replaces what its earlier attempt wrote, so it counts once. The table is all
partial results combined; every ``FOLD_EVERY`` batches one takes in those before it, so
that a read never opens more than that many. Read the table between runs of its stream.

The ids of rows seen are stored by arrival day. A row delivered again carries the arrival time
of its first copy, so a batch compares its rows with the ids of its own days only, however old they are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.session import path_exists

FOLD_EVERY = 20


class ChangeLog:
    """``combine`` turns rows and partial results alike into one row for each key, with the same columns."""

    def __init__(self, spark: SparkSession, root: str, combine: Callable[[DataFrame], DataFrame]):
        self.spark = spark
        self.parts = f"{root.rstrip('/')}/parts"
        self.seen = f"{root.rstrip('/')}/seen"
        self.combine = combine

    def unseen(self, rows: DataFrame, batch_id: int, row_id: str, arrived_at: str) -> DataFrame:
        """One row for each id that no earlier batch had; stores these ids."""
        day = F.coalesce(F.date_format(arrived_at, "yyyy-MM-dd"), F.lit("unknown"))
        rows = rows.dropDuplicates([row_id])
        if path_exists(self.spark, self.seen):
            days = [r.day for r in rows.select(day.alias("day")).distinct().collect()]
            stored = self.spark.read.schema(f"{row_id} long, day string, batch_id long").parquet(self.seen)
            earlier = stored.where(F.col("day").isin(days) & (F.col("batch_id") < batch_id))
            rows = rows.join(earlier.select(row_id), row_id, "left_anti")
        ids = rows.select(row_id, day.alias("day"), F.lit(batch_id).alias("batch_id"))
        (
            ids.hint("rebalance", F.col("day")).write.partitionBy("day", "batch_id")
            .mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(self.seen)
        )
        return rows

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Store the partial result of a batch."""
        fold, place = divmod(batch_id, FOLD_EVERY)
        if fold and not place:
            rows = rows.unionByName(self.spark.read.schema(rows.schema).parquet(f"{self.parts}/fold={fold - 1}/*"))
        self.combine(rows).write.mode("overwrite").parquet(f"{self.parts}/fold={fold}/batch_id={batch_id}")

    def current(self) -> DataFrame | None:
        """The table after all batches so far; None before the first."""
        if not path_exists(self.spark, self.parts):
            return None
        parts = self.spark.read.parquet(self.parts)
        last = parts.agg(F.max("fold")).first()[0]
        return self.combine(parts.where(F.col("fold") == F.lit(last)).drop("fold", "batch_id"))
