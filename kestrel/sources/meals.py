"""The meal log ``(event_id, diner_id, table_id, started_at, wait_ms, recorded_at)``.

Re-delivered rows repeat an ``event_id`` with the same values; each event is
kept once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EVENT_COLUMNS = ["event_id", "diner_id", "table_id", "started_at", "wait_ms", "recorded_at"]


def distinct_events(events: DataFrame) -> DataFrame:
    return events.dropDuplicates(["event_id"])


def late_flag(allowed_hours: int = 24):
    """Recorded more than ``allowed_hours`` after the wait ended (a null wait counts as 0)."""
    ended = F.col("started_at") + F.make_dt_interval(secs=F.coalesce(F.col("wait_ms"), F.lit(0)) / 1000.0)
    return F.col("recorded_at") > ended + F.expr(f"INTERVAL {int(allowed_hours)} HOURS")


def clean_events(events: DataFrame, diners: DataFrame) -> DataFrame:
    """Distinct events of known diners, with ``late``."""
    known = diners.select("diner_id")
    return distinct_events(events).join(known, "diner_id", "left_semi").select(
        *EVENT_COLUMNS, late_flag().alias("late")
    )


def unknown_diner_events(events: DataFrame, diners: DataFrame) -> DataFrame:
    """Distinct events whose diner is not in ``diners``, with a reason."""
    known = diners.select("diner_id")
    return distinct_events(events).join(known, "diner_id", "left_anti").select(
        *EVENT_COLUMNS, F.lit("unknown diner").alias("reason")
    )
