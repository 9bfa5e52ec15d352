"""The fetch log of stored web pages ``(fetch_id, url, fetched_at, status, html)``.

A url's current page is its latest fetch by ``fetched_at``, ties to the larger
``fetch_id``; re-delivered rows repeat a ``fetch_id`` with the same values. A
url is live when that fetch has status 200 and a body.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAGE_COLUMNS = ["url", "fetch_id", "fetched_at", "status", "html", "fetches", "is_live"]


def distinct_fetches(fetches: DataFrame) -> DataFrame:
    return fetches.dropDuplicates(["fetch_id"])


def latest_pages(fetches: DataFrame) -> DataFrame:
    """One row per url: its latest fetch, ``fetches`` (distinct fetch ids) and ``is_live``.

    Re-delivered copies repeat a whole row, so they cannot change the latest
    fetch and only the count needs them removed; grouping by url alone, with
    a distinct count, shuffles the page bodies once instead of twice. The
    explicit hash partitioning by url also serves the distinct count's
    (url, fetch_id) grouping, so no second exchange is planned.
    """
    latest = fetches.repartition("url").groupBy("url").agg(
        F.max_by(
            F.struct("fetch_id", "fetched_at", "status", "html"), F.struct("fetched_at", "fetch_id")
        ).alias("l"),
        F.count_distinct("fetch_id").alias("fetches"),
    )
    return latest.select(
        "url", "l.fetch_id", "l.fetched_at", "l.status", "l.html", "fetches",
        ((F.col("l.status") == 200) & F.col("l.html").isNotNull()).alias("is_live"),
    )


def merge_latest(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Upsert page rows by url: the newer fetch wins.

    ``incoming`` holds rows in ``PAGE_COLUMNS`` form reduced from a complete
    fetch log, so its ``fetches`` already counts every fetch an earlier batch
    saw; the merged count is the larger of the two. Applying the same batch
    twice leaves the table unchanged.
    """
    if current is None:
        return incoming.select(*PAGE_COLUMNS)
    rows = current.select(*PAGE_COLUMNS).unionByName(incoming.select(*PAGE_COLUMNS))
    merged = rows.groupBy("url").agg(
        F.max_by(
            F.struct("fetch_id", "fetched_at", "status", "html", "is_live"),
            F.struct("fetched_at", "fetch_id"),
        ).alias("l"),
        F.max("fetches").alias("fetches"),
    )
    return merged.select("url", "l.fetch_id", "l.fetched_at", "l.status", "l.html", "fetches", "l.is_live")
