"""Structured Streaming jobs that keep tables current while rows arrive.

Every job reads a folder of Parquet files as a file stream and writes through an idempotent
sink, so stopping and restarting resumes without loss or double counting.
Re-delivered rows, which repeat their id, are dropped, and late ones count however late they are.
The checkpoint holds only the stream's progress: ids seen, counts and page bodies are
in the tables that the jobs maintain, not in streaming state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kestrel.operators import clustering as km
from kestrel.sources import follow_log, points, wiki_xml
from kestrel.streaming.changelog import ChangeLog


def _source(spark: SparkSession, landing: str, schema: StructType, files_per_batch: int | None) -> DataFrame:
    """A Parquet file stream; ``files_per_batch`` caps a micro-batch (None: all new files)."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _run(incoming: DataFrame, checkpoint: str, sink: Callable[[DataFrame, int], None]) -> None:
    query = (
        incoming.writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _followers(spark: SparkSession, table_root: str) -> ChangeLog:
    return ChangeLog(spark, table_root, lambda rows: rows.groupBy("user_id").agg(F.sum("followers").alias("followers")))


def follower_counts_stream(spark, landing, schema, table_root, checkpoint, files_per_batch: int | None = None) -> None:
    """Count counted follow lines per followed user as the log arrives."""
    log = _followers(spark, table_root)

    def sink(batch: DataFrame, batch_id: int) -> None:
        edges = follow_log.parse_lines(log.unseen(batch, batch_id, "line_no", "arrived_at")).where(F.col("reason").isNull())
        log.add(edges.select("user_id", F.lit(1).cast("long").alias("followers")), batch_id)

    _run(_source(spark, landing, schema, files_per_batch), checkpoint, sink)


def follower_counts_table(spark, table_root) -> DataFrame | None:
    return _followers(spark, table_root).current()


ACTIVITY = ["event_count", "total_wait", "unmeasured"]


def _activity(spark: SparkSession, table_root: str) -> ChangeLog:
    return ChangeLog(spark, table_root, lambda rows: rows.groupBy("diner_id").agg(*[F.sum(c).alias(c) for c in ACTIVITY]))


def diner_activity_stream(spark, landing, schema, table_root, checkpoint, files_per_batch: int | None = None) -> None:
    """Event count, total wait and unmeasured events per diner as meals arrive."""
    log = _activity(spark, table_root)

    def sink(batch: DataFrame, batch_id: int) -> None:
        values = [F.lit(1), F.coalesce("wait_ms", F.lit(0)), F.col("wait_ms").isNull()]
        events = log.unseen(batch, batch_id, "event_id", "recorded_at")
        log.add(events.select("diner_id", *[v.cast("long").alias(c) for c, v in zip(ACTIVITY, values)]), batch_id)

    _run(_source(spark, landing, schema, files_per_batch), checkpoint, sink)


def diner_activity_table(spark, table_root, diners: DataFrame) -> DataFrame:
    """All diners with their streamed activity, zeros for idle ones."""
    cur = _activity(spark, table_root).current()
    if cur is None:
        cur = spark.createDataFrame([], "diner_id long, event_count long, total_wait long, unmeasured long")
    return diners.select("diner_id").join(cur, "diner_id", "left").select(
        "diner_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ACTIVITY]
    )


PAGE_COLUMNS = ["url", "fetch_id", "fetched_at", "status", "html", "fetches", "is_live"]


def _pages(spark: SparkSession, table_root: str) -> ChangeLog:
    def combine(rows: DataFrame) -> DataFrame:
        latest = F.max_by(F.struct("fetch_id", "fetched_at", "status", "html"), F.struct("fetched_at", "fetch_id"))
        return rows.groupBy("url").agg(latest.alias("l"), F.sum("fetches").alias("fetches")).select("url", "l.*", "fetches")

    return ChangeLog(spark, table_root, combine)


def pages_latest_stream(spark, landing, schema, table_root, checkpoint, files_per_batch: int | None = None) -> None:
    """Keep each url's latest fetch; an older fetch never replaces a newer one."""
    log = _pages(spark, table_root)

    def sink(batch: DataFrame, batch_id: int) -> None:
        fetches = log.unseen(batch, batch_id, "fetch_id", "fetched_at")
        log.add(fetches.select("url", "fetch_id", "fetched_at", "status", "html", F.lit(1).cast("long").alias("fetches")), batch_id)

    _run(_source(spark, landing, schema, files_per_batch), checkpoint, sink)


def pages_table(spark, table_root) -> DataFrame | None:
    pages = _pages(spark, table_root).current()
    return pages and pages.withColumn("is_live", (F.col("status") == 200) & F.col("html").isNotNull()).select(PAGE_COLUMNS)


DOC_COLUMNS = ["doc_id", "title", "text", "dump_name"]


def _documents(spark: SparkSession, table_root: str) -> ChangeLog:
    def combine(rows: DataFrame) -> DataFrame:
        newest = F.max_by(F.struct("title", "text", "dump_name", "dumped_at", "fragment_id"), F.struct("dumped_at", "fragment_id"))
        return rows.groupBy("doc_id").agg(newest.alias("d")).select("doc_id", "d.*")

    return ChangeLog(spark, table_root, combine)


def wiki_pages_stream(spark, landing, schema, table_root, checkpoint, files_per_batch: int | None = None) -> None:
    """Keep one document per page id from its newest fragment as dumps arrive."""
    log = _documents(spark, table_root)

    def sink(batch: DataFrame, batch_id: int) -> None:
        pages = wiki_xml.parse_pages(batch).where(F.col("doc_id").isNotNull())
        text = wiki_xml.last_revision_text(F.col("revisions")).alias("text")
        log.add(pages.select("doc_id", "title", text, "dump_name", "dumped_at", "fragment_id"), batch_id)

    _run(_source(spark, landing, schema, files_per_batch), checkpoint, sink)


def documents_table(spark, table_root) -> DataFrame | None:
    docs = _documents(spark, table_root).current()
    return docs and docs.select(DOC_COLUMNS)


def points_assign_stream(
    spark, landing, schema, centres: list[list[float]], table_root, checkpoint, files_per_batch: int | None = None
) -> None:
    """Label arriving points against fixed centres; invalid points go to a quarantine.

    Each batch writes its labels and its quarantine under its batch id, so a
    replayed batch replaces its own output and every point is stored once.
    """
    incoming = _source(spark, landing, schema, files_per_batch)

    def sink(batch: DataFrame, batch_id: int) -> None:
        checked = points.validate_points(batch).persist()
        good = checked.where(F.col("reason").isNull()).select("point_id", "features")
        km.nearest_centroid(good, centres).write.mode("overwrite").parquet(
            f"{table_root}/labels/batch_id={batch_id:012d}"
        )
        checked.where(F.col("reason").isNotNull()).select("point_id", "features", "reason").write.mode(
            "overwrite"
        ).parquet(f"{table_root}/quarantine/batch_id={batch_id:012d}")
        checked.unpersist()

    _run(incoming, checkpoint, sink)


def labels_table(spark, table_root) -> DataFrame:
    return spark.read.parquet(f"{table_root}/labels").select("point_id", "cluster_id", "distance")
