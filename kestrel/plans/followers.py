"""Follower-graph jobs over the ``follow_lines`` table of a tables folder.

Each job takes ``(spark, tables_dir)`` and returns its result DataFrame; jobs
with files to produce write them under the session's work folder first and
return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from kestrel.operators import followers as fo
from kestrel.operators import graph, sketches
from kestrel.session import fresh_path, output_path, read_table
from kestrel.sources import follow_log, text_io

COUNT_SCHEMA = StructType(
    [StructField("user_id", LongType(), False), StructField("followers", LongType(), False)]
)


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "follow_lines")


def _edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return follow_log.follow_edges(_lines(spark, tables_dir))


def _counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fo.follower_counts(_edges(spark, tables_dir))


def _graph_edges(spark: SparkSession, tables_dir: str, drop_self: bool) -> DataFrame:
    """Distinct ``(src follower, dst followed)`` edges with a known follower."""
    edges = fo.known_follower_edges(_edges(spark, tables_dir)).select(
        F.col("follower_id").alias("src"), F.col("user_id").alias("dst")
    )
    if drop_self:
        edges = edges.where(F.col("src") != F.col("dst"))
    return edges.distinct()


def follow_edges_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the log into an edges table and a quarantine of bad lines; rerun replaces.

    Each output scans only the columns it needs and de-duplicates after
    parsing, so the edges shuffle carries fixed-width columns and only the
    few bad lines carry their raw text.
    """
    lines = _lines(spark, tables_dir)
    edges_path = output_path(spark, tables_dir, "follow_edges")
    follow_log.follow_edges(lines).write.mode("overwrite").parquet(edges_path)
    follow_log.bad_lines(lines).write.mode("overwrite").parquet(
        output_path(spark, tables_dir, "follow_edges_quarantine")
    )
    return spark.read.parquet(edges_path)


def follower_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follow lines per followed user."""
    return _counts(spark, tables_dir)


def mean_followers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean followers over followed users, also written as one labelled text line."""
    path = output_path(spark, tables_dir, "mean_followers")
    text_io.labelled_value_sink(fo.follower_average(_counts(spark, tables_dir)), "avg_followers", path)
    return text_io.labelled_value_read(spark, path, "avg_followers", "double")


def follower_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users per exact follower count, written as ascending tab-separated lines."""
    path = output_path(spark, tables_dir, "follower_histogram")
    hist = fo.follower_distribution(_counts(spark, tables_dir))
    text_io.kv_text_sink(hist, path, order_by=["followers"])
    schema = "followers bigint, users bigint"
    return text_io.kv_text_read(spark, path, schema).orderBy("followers")


def most_followed_users(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """The ``k`` most-followed users, written as ``user_id<TAB>followers`` in rank order."""
    path = output_path(spark, tables_dir, "most_followed_users")
    top = fo.top_followed(_counts(spark, tables_dir), k)
    text_io.kv_text_sink(top.select("user_id", "followers").coalesce(1), path)
    back = text_io.kv_text_read(spark, path, COUNT_SCHEMA)
    return fo.top_followed(back, k)


def follower_counts_text_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the counts as tab-separated text to a fresh folder and read them back."""
    path = fresh_path(spark, "follower_counts_text")
    text_io.kv_text_sink(_counts(spark, tables_dir), path)
    return text_io.kv_text_read(spark, path, COUNT_SCHEMA)


def followee_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follow lines and distinct followed users per follower."""
    return fo.followee_counts(_edges(spark, tables_dir))


def distinct_follower_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct known followers and their lines per followed user."""
    return fo.distinct_follower_counts(_edges(spark, tables_dir))


def daily_follows_late(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event day, on-time and late lines; late lines go to a side table."""
    edges = _edges(spark, tables_dir).persist()
    fo.late_follows(edges).write.mode("overwrite").parquet(output_path(spark, tables_dir, "late_follows"))
    result = fo.daily_follows(edges)
    path = output_path(spark, tables_dir, "daily_follows")
    result.write.mode("overwrite").parquet(path)
    edges.unpersist()
    return spark.read.parquet(path)


def approx_distinct_followers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HLL estimate of distinct known followers per followed user."""
    edges = fo.known_follower_edges(_edges(spark, tables_dir))
    return edges.groupBy("user_id").agg(
        sketches.approx_distinct("follower_id", 14).alias("est_distinct_followers")
    )


def follower_count_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of follower counts, with the exact maximum as q = 1.0."""
    qs = [0.5, 0.9, 0.99, 0.999]
    summary = sketches.approx_quantiles(_counts(spark, tables_dir), "followers", qs)
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs + [1.0]]).alias("q"),
                         F.concat(F.col("qv"), F.array(F.col("max_value"))).alias("v"))
    return summary.select(F.inline(pairs)).select(
        F.col("q").cast("double").alias("q"), F.col("v").cast("long").alias("followers_at_q")
    )


def heavy_followed_users(spark: SparkSession, tables_dir: str, share: float = 0.005, k: int = 2000) -> DataFrame:
    """Users followed by at least ``share`` of counted lines, from a Misra-Gries pass.

    With ``k`` counters an estimate undercounts by at most ``N / (k + 1)``, so
    reporting estimates of at least ``share * N - N / (2 (k + 1))`` keeps every
    user at ``share`` and none below ``share - 1 / (k + 1)``.
    """
    est, total = sketches.frequent_items(_edges(spark, tables_dir), "user_id", k)
    cutoff = share * total - total / (2.0 * (k + 1))
    return est.where(F.col("est") >= F.lit(cutoff)).select(
        "user_id", F.col("est").alias("est_followers")
    )


def two_hop_reach(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """Direct and two-step follower reach of the ``k`` most-followed users."""
    targets = fo.top_followed(_counts(spark, tables_dir), k).select(
        F.col("user_id").alias("target")
    )
    edges = _graph_edges(spark, tables_dir, drop_self=False)
    return graph.two_hop_reach(edges, targets).select(
        F.col("target").alias("user_id"), "direct", "two_hop"
    )


def mutual_follow_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unordered pairs of different users who follow each other."""
    edges = fo.known_follower_edges(_edges(spark, tables_dir)).select(
        F.col("follower_id").alias("src"), F.col("user_id").alias("dst")
    )
    return graph.mutual_pairs(edges)


def follower_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank over distinct follower-to-followed edges between different users."""
    ranks = graph.pagerank(_graph_edges(spark, tables_dir, drop_self=True))
    return ranks.select(F.col("node").alias("user_id"), "rank")


def follow_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weakly connected components of the follow graph."""
    edges = _graph_edges(spark, tables_dir, drop_self=False)
    comps = graph.connected_components(edges)
    return comps.select(F.col("node").alias("user_id"), "component_id", "component_size")
