"""Link-graph jobs over the ``crawl_pages`` and ``crawl_seeds`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import graph
from kestrel.operators import links as lk
from kestrel.session import output_path, read_table, stored
from kestrel.sources import crawl
from kestrel.sources.versioned_table import VersionedTable


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The links of every url's latest fetch, as a table without page bodies."""
    return stored(lk.page_links(read_table(spark, tables_dir, "crawl_pages")), "page_links")


def _pairs(pages: DataFrame) -> DataFrame:
    return stored(lk.link_pairs(lk.extract_links(pages)), "link_pairs")


def pages_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current page of every url, upserted into the stored pages table.

    The fetch log is reduced to its latest fetch per url and upserted by url,
    the newer fetch winning. The batch is named by the newest fetch time and
    the number of fetches it covers, so re-running on the same log is a no-op
    and a grown log is merged.
    """
    fetches = read_table(spark, tables_dir, "crawl_pages")
    incoming = crawl.latest_pages(fetches)
    stats = fetches.agg(F.max("fetched_at").alias("newest"), F.count_distinct("fetch_id").alias("n")).first()
    batch = f"through-{stats['newest']:%Y%m%dT%H%M%S%f}-{stats['n']}" if stats["newest"] else "empty"
    table = VersionedTable(spark, output_path(spark, tables_dir, "pages"))
    table.merge(batch, lambda current: crawl.merge_latest(current, incoming))
    return table.current().select(*crawl.PAGE_COLUMNS)


def extract_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every absolute double-quoted link of every live page."""
    return lk.extract_links(_pages(spark, tables_dir))


def resolve_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct links with their counts and whether the target is live."""
    pages = _pages(spark, tables_dir)
    return lk.resolve_links(_pairs(pages), pages)


def dead_links_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linked targets that are not live pages."""
    pages = _pages(spark, tables_dir)
    return lk.dead_links(_pairs(pages), pages)


def in_link_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct live in-linking pages and distinct out-link targets per live page."""
    pages = _pages(spark, tables_dir)
    return lk.link_degrees(_pairs(pages), pages)


def link_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of live pages over links between different live pages."""
    pages = _pages(spark, tables_dir)
    edges = lk.live_edges(_pairs(pages), pages)
    nodes = pages.where("is_live").select(F.col("url").alias("node"))
    return graph.pagerank(edges, nodes).select(F.col("node").alias("url"), "rank")


def link_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Breadth-first reach of live pages from every seed within its limits."""
    pages = _pages(spark, tables_dir)
    seeds = read_table(spark, tables_dir, "crawl_seeds")
    return lk.link_reach(_pairs(pages), pages, seeds)


def link_reach_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages first reached at each depth from every seed, whatever its page budget."""
    pages = _pages(spark, tables_dir)
    depths = lk.link_depths(_pairs(pages), pages, read_table(spark, tables_dir, "crawl_seeds"))
    return depths.groupBy("seed_id", "depth").agg(F.count(F.lit(1)).alias("pages"))


def crawl_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store each seed's selected pages as numbered files, one partition per seed.

    Each run replaces the whole archive, so seeds that are gone or dead leave no pages.
    """
    pages = _pages(spark, tables_dir)
    seeds = read_table(spark, tables_dir, "crawl_seeds")
    reached = stored(lk.link_reach(_pairs(pages), pages, seeds), "link_reach")
    fetches = read_table(spark, tables_dir, "crawl_pages").join(reached.select("url"), "url", "left_semi")
    archive = lk.page_archive(reached, crawl.latest_pages(fetches))
    path = output_path(spark, tables_dir, "crawl_archive")
    archive.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        "seed_id"
    ).parquet(path)
    return spark.read.schema(archive.schema).parquet(path).select(
        F.col("seed_id").cast("long").alias("seed_id"), "seq", "file_name", "url", "depth", "html"
    )
