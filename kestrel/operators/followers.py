"""Follower statistics over an edge table ``(user_id, follower_id, ...)``.

``user_id`` is the followed user. Each edge row is one follow line: repeats,
self-follows and null followers all count toward a user's followers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.parse import utc_day


def follower_counts(edges: DataFrame) -> DataFrame:
    """``(user_id, followers)``: edges per followed user."""
    return edges.groupBy("user_id").agg(F.count(F.lit(1)).alias("followers"))


def follower_average(counts: DataFrame) -> DataFrame:
    """``(avg_followers)``: mean of the counts over users with a follower; null if none."""
    return counts.agg(F.avg("followers").cast("double").alias("avg_followers"))


def follower_distribution(counts: DataFrame) -> DataFrame:
    """``(followers, users)``: users at each exact count, ascending."""
    return (
        counts.groupBy("followers")
        .agg(F.count(F.lit(1)).alias("users"))
        .orderBy("followers")
    )


def top_followed(counts: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` most-followed users with ``rank`` from 1; ties by ascending id.

    The limit runs as a local-then-global top-k; the ranking window then sees
    only ``k`` rows.
    """
    order = [F.desc("followers"), F.asc("user_id")]
    top = counts.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order))).orderBy("rank")


def known_follower_edges(edges: DataFrame) -> DataFrame:
    """Edges whose follower id parsed."""
    return edges.where(F.col("follower_id").isNotNull())


def followee_counts(edges: DataFrame) -> DataFrame:
    """``(follower_id, follows, distinct_follows)`` over edges with a known follower."""
    pairs = (
        known_follower_edges(edges)
        .groupBy("follower_id", "user_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return pairs.groupBy("follower_id").agg(
        F.sum("n").alias("follows"), F.count(F.lit(1)).alias("distinct_follows")
    )


def distinct_follower_counts(edges: DataFrame) -> DataFrame:
    """``(user_id, distinct_followers, lines)`` over edges with a known follower.

    Grouping first by the pair spreads a heavily followed user over many
    tasks; the second grouping sees one row per pair.
    """
    pairs = (
        known_follower_edges(edges)
        .groupBy("user_id", "follower_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return pairs.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("distinct_followers"), F.sum("n").alias("lines")
    )


def daily_follows(edges: DataFrame, allowed_delay_hours: int = 48) -> DataFrame:
    """Per UTC day of ``followed_at``: on-time and late lines and distinct followed users.

    A line is on time when it arrived at most ``allowed_delay_hours`` after the
    follow.
    """
    late = F.col("arrived_at") > F.col("followed_at") + F.expr(
        f"INTERVAL {int(allowed_delay_hours)} HOURS"
    )
    per_user = (
        edges.withColumn("day", utc_day(F.col("followed_at")))
        .withColumn("is_late", late)
        .groupBy("day", "user_id")
        .agg(
            F.count_if(~F.col("is_late")).alias("on_time"),
            F.count_if(F.col("is_late")).alias("late"),
        )
    )
    return per_user.groupBy("day").agg(
        F.sum("on_time").alias("on_time"),
        F.sum("late").alias("late"),
        F.count(F.lit(1)).alias("distinct_users"),
    )


def late_follows(edges: DataFrame, allowed_delay_hours: int = 48) -> DataFrame:
    """The lines that arrived more than ``allowed_delay_hours`` after the follow."""
    return edges.where(
        F.col("arrived_at")
        > F.col("followed_at") + F.expr(f"INTERVAL {int(allowed_delay_hours)} HOURS")
    )
