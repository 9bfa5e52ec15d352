"""Tables maintained by daily merges.

Each UTC day of the arrival column is one batch, applied in day order. A table is split by key into buckets,
each a folder, and a day replaces only the buckets that hold one of its keys. Every row says which day changed it last, so a
day that was applied to some buckets before a run failed isn't added to them again.

Which days are applied is recorded with the number and a hash of their source rows. A run reads the source once to compare them
and aggregates only new days. If the rows of an applied day have changed, or a day before the last one turns
up, the table is built anew from all days.
"""

from __future__ import annotations

import datetime
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType

from kestrel.functions.parse import utc_day
from kestrel.session import output_path, path_exists, read_table, stored
from kestrel.sources import follow_log, meals

#: Source rows for each bucket of a new table, up to one bucket for each shuffle partition.
BUCKET_ROWS = 1_000_000

APPLIED = "build int, folder string, buckets int, day date, rows long, mark long"


def merge_day(current: DataFrame, rows: DataFrame, key: str, latest: str, day: datetime.date) -> DataFrame:
    """Add the day's ``rows`` to those of the same key in ``current``, unless they were added before.

    Both have ``bucket``, ``key``, ``latest`` and columns that are summed; ``current`` has ``through``, the day that changed it last.
    """
    sums = [c for c in rows.columns if c not in ("bucket", key, latest)]
    new = rows.withColumns({"through": F.lit(day), "is_new": F.lit(True)})
    both = current.withColumn("is_new", F.lit(False)).unionByName(new).repartition("bucket")
    before = F.coalesce(F.max(F.when(~F.col("is_new"), F.col("through"))) >= F.lit(day), F.lit(False))
    counted = both.groupBy("bucket", key).agg(
        before.alias("before"), F.max(latest).alias(latest), F.max("through").alias("through"),
        *[F.sum(F.when(F.col("is_new") == flag, F.col(c)).otherwise(0)).alias(f"{c} {flag}") for c in sums for flag in (False, True)],
    )
    totals = [(F.col(f"{c} False") + F.when(F.col("before"), 0).otherwise(F.col(f"{c} True"))).alias(c) for c in sums]
    return counted.select(key, *totals, latest, "through", "bucket")


def keep_current(
    spark: SparkSession, root: str, log: DataFrame, daily: Callable[[DataFrame], DataFrame], key: str, latest: str
) -> DataFrame:
    """The table below ``root`` with all days of ``log`` applied.

    ``log`` has its ``day``; ``daily`` turns rows of it into sums and ``latest`` for each day and key.
    """
    columns = [c for c in daily(log).columns if c != "day"]
    schema = daily(log).select(*columns).schema.add("through", DateType()).add("bucket", IntegerType())
    marks = log.groupBy("day").agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*log.columns)))
    found = {day: (rows, mark) for day, rows, mark in marks.collect()}
    record = spark.read.schema(APPLIED).parquet(f"{root}/applied").collect() if path_exists(spark, f"{root}/applied") else []
    build = max((r["build"] for r in record), default=0)
    applied = {r["day"]: r for r in record if r["build"] == build}
    days = sorted(set(found) - set(applied))
    changed = any(found.get(day) != (r["rows"], r["mark"]) for day, r in applied.items())
    if not applied or changed or (days and days[0] < max(applied)):
        build, days, folder = build + 1, sorted(found), uuid.uuid4().hex
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        buckets = min(partitions, 1 + sum(rows for rows, _ in found.values()) // BUCKET_ROWS)
    else:
        folder, buckets = next((r["folder"], r["buckets"]) for r in applied.values())
    table = f"{root}/tables/{folder}"
    if days:
        bucket = F.pmod(F.hash(key), F.lit(buckets)).alias("bucket")
        rows = stored(daily(log.where(F.col("day").isin(days))).select("*", bucket).repartitionByRange("day", key), "daily")
        touched = {r["day"]: r["in"] for r in rows.groupBy("day").agg(F.collect_set("bucket").alias("in")).collect()}
        for day in (d for d in days if d in touched):
            current = spark.createDataFrame([], schema)
            if path_exists(spark, table):
                current = spark.read.schema(schema).parquet(table).where(F.col("bucket").isin(touched[day]))
            merged = merge_day(current, rows.where(F.col("day") == F.lit(day)).drop("day"), key, latest, day)
            merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(table)
        spark.createDataFrame([(build, folder, buckets, day, *found[day]) for day in days], APPLIED).coalesce(1).write.mode(
            "append"
        ).parquet(f"{root}/applied")
    if not path_exists(spark, table):
        return spark.createDataFrame([], schema).select(*columns)
    return spark.read.schema(schema).parquet(table).select(*columns)


def follower_counts_upsert(spark: SparkSession, tables_dir: str, table_root: str | None = None) -> DataFrame:
    """Fold each arrival day's counted lines into a stored follower count table."""
    lines = read_table(spark, tables_dir, "follow_lines").select("line_no", "line", "followed_at", "arrived_at")

    def daily(log: DataFrame) -> DataFrame:
        day = utc_day(F.col("arrived_at")).alias("day")
        return follow_log.follow_edges(log).groupBy(day, "user_id").agg(
            F.count(F.lit(1)).alias("followers"), F.max("arrived_at").alias("last_arrived_at")
        )

    root = table_root or output_path(spark, tables_dir, "follower_counts_by_day")
    return keep_current(spark, root, lines.withColumn("day", utc_day(F.col("arrived_at"))), daily, "user_id", "last_arrived_at")


def diner_activity_upsert(spark: SparkSession, tables_dir: str, table_root: str | None = None) -> DataFrame:
    """Merge each recording day's events into a stored per-diner activity table.

    The result has every diner of ``diners``, idle ones with zeros, and no other.
    """
    events = read_table(spark, tables_dir, "meal_events").select("event_id", "diner_id", "wait_ms", "recorded_at")

    def daily(log: DataFrame) -> DataFrame:
        return meals.distinct_events(log).groupBy(utc_day(F.col("recorded_at")).alias("day"), "diner_id").agg(
            F.count(F.lit(1)).alias("event_count"),
            F.coalesce(F.sum("wait_ms"), F.lit(0)).alias("total_wait"),
            F.count_if(F.col("wait_ms").isNull()).alias("unmeasured"),
            F.max("recorded_at").alias("last_recorded_at"),
        )

    root = table_root or output_path(spark, tables_dir, "diner_activity_by_day")
    table = keep_current(spark, root, events.withColumn("day", utc_day(F.col("recorded_at"))), daily, "diner_id", "last_recorded_at")
    diners = read_table(spark, tables_dir, "diners").select("diner_id")
    return diners.join(table, "diner_id", "left").select(
        "diner_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("event_count", "total_wait", "unmeasured")], "last_recorded_at"
    )
