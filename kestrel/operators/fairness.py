"""Activity and fairness of service over entities.

For per-entity event counts x and total waits w over n entities: mean count,
mean of the wait totals, ``min(x) / max(x)`` and Jain's index
``sum(x)^2 / (n * sum(x^2))``, which lies in [1/n, 1]. Ratios are null when
their denominator is 0. Idle entities count toward n with zeros.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.parse import utc_hour


def entity_activity(events: DataFrame, entities: DataFrame, entity: str = "diner_id", wait: str = "wait_ms") -> DataFrame:
    """``(entity, event_count, total_wait, unmeasured, last_recorded_at)`` for every entity.

    A null wait counts as an event that adds 0 wait. Entities without events
    get zeros and a null time.
    """
    per = events.groupBy(entity).agg(
        F.count(F.lit(1)).alias("event_count"),
        F.coalesce(F.sum(wait), F.lit(0)).alias("total_wait"),
        F.count_if(F.col(wait).isNull()).alias("unmeasured"),
        F.max("recorded_at").alias("last_recorded_at"),
    )
    keep = [c for c in entities.columns if c != entity]
    return entities.select(entity, *keep).join(per, entity, "left").select(
        entity,
        *keep,
        F.coalesce("event_count", F.lit(0)).cast("long").alias("event_count"),
        F.coalesce("total_wait", F.lit(0)).cast("long").alias("total_wait"),
        F.coalesce("unmeasured", F.lit(0)).cast("long").alias("unmeasured"),
        "last_recorded_at",
    )


def fairness_summary(activity: DataFrame, by: list[str] | None = None) -> DataFrame:
    """``(n, avg_count, avg_wait, min_max_ratio, jain_index)``, overall or per group."""
    x = F.col("event_count").cast("double")
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.avg(x).alias("avg_count"),
        F.avg(F.col("total_wait").cast("double")).alias("avg_wait"),
        F.try_divide(F.min(x), F.max(x)).alias("min_max_ratio"),
        F.try_divide(F.pow(F.sum(x), 2), F.count(F.lit(1)) * F.sum(x * x)).alias("jain_index"),
    ]
    return activity.groupBy(*by).agg(*aggs) if by else activity.agg(*aggs)


def hourly_meals(events: DataFrame, allowed_hours: int = 24) -> DataFrame:
    """``(hour, on_time, late, on_time_wait)`` per UTC hour of ``started_at``.

    An event is on time when recorded at most ``allowed_hours`` after the end
    of its hour.
    """
    hour = utc_hour(F.col("started_at"))
    return (
        events.withColumn("hour", hour)
        .withColumn("is_late", F.col("recorded_at") > F.col("hour") + F.expr(f"INTERVAL {int(allowed_hours) + 1} HOURS"))
        .groupBy("hour")
        .agg(
            F.count_if(~F.col("is_late")).alias("on_time"),
            F.count_if(F.col("is_late")).alias("late"),
            F.coalesce(F.sum(F.when(~F.col("is_late"), F.col("wait_ms"))), F.lit(0)).cast("long").alias("on_time_wait"),
        )
    )


def late_meals(events: DataFrame, allowed_hours: int = 24) -> DataFrame:
    hour = utc_hour(F.col("started_at"))
    return events.where(F.col("recorded_at") > hour + F.expr(f"INTERVAL {int(allowed_hours) + 1} HOURS"))
