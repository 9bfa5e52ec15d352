"""Dining-log jobs over the ``meal_events`` and ``diners`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import fairness as fa
from kestrel.operators import sketches
from kestrel.session import output_path, read_table
from kestrel.sources import meals


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return meals.distinct_events(read_table(spark, tables_dir, "meal_events"))


def _diners(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "diners")


def meal_events_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct events of known diners to a table, with a late flag; the rest to a quarantine."""
    raw, diners = read_table(spark, tables_dir, "meal_events"), _diners(spark, tables_dir)
    path = output_path(spark, tables_dir, "meal_events_clean")
    meals.clean_events(raw, diners).write.mode("overwrite").parquet(path)
    meals.unknown_diner_events(raw, diners).write.mode("overwrite").parquet(
        output_path(spark, tables_dir, "meal_events_quarantine")
    )
    return spark.read.parquet(path)


def _activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    diners = _diners(spark, tables_dir).select("diner_id", "table_id")
    return fa.entity_activity(_events(spark, tables_dir), diners)


def diner_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event count, total wait and unmeasured events per diner, idle diners included."""
    return _activity(spark, tables_dir).select("diner_id", "event_count", "total_wait", "unmeasured")


def fairness_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How evenly meals and waiting are spread over all diners."""
    return fa.fairness_summary(_activity(spark, tables_dir))


def table_fairness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fairness measures of each table's diners."""
    return fa.fairness_summary(_activity(spark, tables_dir), by=["table_id"])


def hourly_meals_late(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Meals per UTC hour, on time or late; late events also go to a side table."""
    events = _events(spark, tables_dir).persist()
    fa.late_meals(events).write.mode("overwrite").parquet(output_path(spark, tables_dir, "late_meals"))
    path = output_path(spark, tables_dir, "hourly_meals")
    fa.hourly_meals(events).write.mode("overwrite").parquet(path)
    events.unpersist()
    return spark.read.parquet(path)


def wait_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile of measured waits per table."""
    measured = _events(spark, tables_dir).where(F.col("wait_ms").isNotNull())
    q = sketches.approx_quantiles(measured, "wait_ms", [0.5, 0.95, 0.99], by=["table_id"])
    return q.select(
        "table_id",
        F.col("n").alias("events"),
        F.col("qv")[0].cast("long").alias("p50"),
        F.col("qv")[1].cast("long").alias("p95"),
        F.col("qv")[2].cast("long").alias("p99"),
        F.col("max_value").cast("long").alias("max_wait"),
    )
