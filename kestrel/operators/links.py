"""Link-graph operators over stored pages; none touches the network.

A link is every occurrence in a page's html of the exact text ``href="``
followed by a value up to the next ``"`` that starts with ``http``
(case-sensitive). Values are not normalised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from kestrel.operators.ordering import number_rows
from kestrel.session import fresh_path, stored

# A zero-width lookahead captures the value, so an href= inside a value is
# still found as its own occurrence.
LINK_PATTERN = 'href="(?=(http[^"]*)")'


def page_links(fetches: DataFrame) -> DataFrame:
    """``(url, status, is_live, links)`` of each url's latest fetch; ``links`` holds its link values in order.

    Links are taken from every fetch where it is read, so page bodies are never shuffled.
    """
    links = F.regexp_extract_all(F.col("html"), F.lit(LINK_PATTERN), 1)
    found = F.when((F.col("status") == 200) & F.col("html").isNotNull(), links)
    latest = fetches.select("url", "fetched_at", "fetch_id", "status", found.alias("links")).groupBy("url").agg(
        F.max_by(F.struct("status", "links"), F.struct("fetched_at", "fetch_id")).alias("l")
    )
    return latest.select("url", "l.status", F.col("l.links").isNotNull().alias("is_live"), "l.links")


def extract_links(pages: DataFrame) -> DataFrame:
    """``(src_url, link_no, dst_url)``: every link of the live pages of ``page_links``, numbered from 0."""
    return pages.where("is_live").select(
        F.col("url").alias("src_url"), F.posexplode("links").alias("link_no", "dst_url")
    ).withColumn("link_no", F.col("link_no").cast("int"))


def link_pairs(links: DataFrame) -> DataFrame:
    """``(src_url, dst_url, occurrences)``: distinct links with their counts."""
    return links.groupBy("src_url", "dst_url").agg(F.count(F.lit(1)).alias("occurrences"))


def resolve_links(pairs: DataFrame, pages: DataFrame) -> DataFrame:
    """Add ``is_live``: whether the target is a live page."""
    live = pages.where("is_live").select(F.col("url").alias("dst_url"), F.lit(True).alias("live"))
    return pairs.join(live, "dst_url", "left").select(
        "src_url", "dst_url", "occurrences", F.coalesce("live", F.lit(False)).alias("is_live")
    )


def dead_links(pairs: DataFrame, pages: DataFrame) -> DataFrame:
    """``(dst_url, sources, links, last_status)`` for targets that are not live."""
    status = pages.select(F.col("url").alias("dst_url"), "status", "is_live")
    dead = pairs.join(status, "dst_url", "left").where(~F.coalesce("is_live", F.lit(False)))
    return dead.groupBy("dst_url").agg(
        F.count(F.lit(1)).alias("sources"),
        F.sum("occurrences").alias("links"),
        F.first("status").alias("last_status"),
    )


def link_degrees(pairs: DataFrame, pages: DataFrame) -> DataFrame:
    """``(url, in_sources, out_targets)`` for every live page, self-links excluded."""
    others = pairs.where(F.col("src_url") != F.col("dst_url"))
    out = others.groupBy(F.col("src_url").alias("url")).agg(F.count(F.lit(1)).alias("out_targets"))
    inn = others.groupBy(F.col("dst_url").alias("url")).agg(F.count(F.lit(1)).alias("in_sources"))
    live = pages.where("is_live").select("url")
    return live.join(inn, "url", "left").join(out, "url", "left").select(
        "url",
        F.coalesce("in_sources", F.lit(0)).alias("in_sources"),
        F.coalesce("out_targets", F.lit(0)).alias("out_targets"),
    )


def live_edges(pairs: DataFrame, pages: DataFrame) -> DataFrame:
    """Distinct ``(src, dst)`` between different live pages."""
    live = pages.where("is_live").select(F.col("url").alias("dst_url"))
    return pairs.where(F.col("src_url") != F.col("dst_url")).join(live, "dst_url", "left_semi").select(
        F.col("src_url").alias("src"), F.col("dst_url").alias("dst")
    )


def link_depths(pairs: DataFrame, pages: DataFrame, seeds: DataFrame) -> DataFrame:
    """``(seed_id, url, depth)``: breadth-first reach of live pages from each seed.

    ``seeds`` holds ``seed_id, seed_url, max_depth``. The seed has depth 0; a
    live target of a page at depth d gets depth d+1 unless it has a smaller
    one, up to ``max_depth``. Dead targets are never reached.

    All seeds advance together. Each has a bit in a mask of 64, so a page that many of them reach at one depth is one
    row there. Each level is a table of its own, in which a page has the bits of the seeds that reach it there first, and is
    never written again. Earlier levels are only looked up for the pages just reached; where they are large, Spark filters
    them by those pages before it shuffles them.
    """
    spark = pages.sparkSession
    live = pages.where("is_live").select("url")
    edges = stored(pairs.join(live.withColumnRenamed("url", "dst_url"), "dst_url", "left_semi").select(
        F.col("src_url").alias("src"), F.col("dst_url").alias("dst")
    ), "link_edges")
    numbered = seeds.select("seed_id", "seed_url", "max_depth", F.monotonically_increasing_id().alias("number"))
    bits = stored(numbered.select(
        "seed_id", F.col("seed_url").alias("url"), "max_depth", F.floor(F.col("number") / 64).alias("mask"),
        F.expr("shiftleft(1L, CAST(number % 64 AS INT))").alias("bit"),
    ), "link_seeds")
    root = fresh_path(spark, "link_levels")
    start = bits.where("max_depth >= 0").join(live, "url", "left_semi")
    level = start.groupBy("url", "mask").agg(F.bit_or("bit").alias("bits"))
    paths: list[str] = []
    while True:
        paths.append(f"{root}/depth={len(paths)}")
        written = Observation()
        level.observe(written, F.count(F.lit(1)).alias("pages")).write.parquet(paths[-1])
        if not written.get["pages"]:
            break
        frontier = spark.read.schema(level.schema).parquet(paths[-1])
        going = bits.where(F.col("max_depth") >= len(paths)).groupBy("mask").agg(F.bit_or("bit").alias("going"))
        reached = (
            frontier.join(going, "mask").withColumn("bits", F.col("bits").bitwiseAND(F.col("going"))).where("bits <> 0")
            .join(edges, F.col("url") == F.col("src"))
            .groupBy(F.col("dst").alias("url"), "mask").agg(F.bit_or("bits").alias("bits"))
        )
        earlier = spark.read.schema(level.schema).parquet(*paths).withColumnRenamed("bits", "known")
        known = F.coalesce(F.bit_or("known"), F.lit(0).cast("long"))
        level = (
            reached.join(earlier, ["url", "mask"], "left").groupBy("url", "mask", "bits").agg(known.alias("known"))
            .select("url", "mask", F.col("bits").bitwiseAND(F.bitwise_not("known")).alias("bits")).where("bits <> 0")
        )
    levels = spark.read.schema("url string, mask bigint, bits bigint, depth int").option("basePath", root).parquet(*paths)
    return levels.join(bits.drop("url"), "mask").where(F.col("bits").bitwiseAND(F.col("bit")) != 0).select("seed_id", "url", "depth")


def link_reach(pairs: DataFrame, pages: DataFrame, seeds: DataFrame) -> DataFrame:
    """``(seed_id, url, depth, seq)``: the pages of ``link_depths`` within each seed's budget.

    Reached urls are numbered in (depth, url) order and cut at the seed's
    ``max_pages`` (null: no cut).
    """
    numbered = number_rows(link_depths(pairs, pages, seeds), ["seed_id"], ["depth", "url"])
    budget = seeds.select("seed_id", "max_pages")
    return (
        numbered.join(budget, "seed_id")
        .where(F.col("max_pages").isNull() | (F.col("seq") <= F.col("max_pages")))
        .select("seed_id", "url", "depth", "seq")
    )


def page_archive(reached: DataFrame, pages: DataFrame) -> DataFrame:
    """``(seed_id, seq, file_name, url, depth, html)``: each selected page as a numbered file."""
    return reached.join(pages.select("url", "html"), "url").select(
        "seed_id", "seq", F.format_string("%d.html", F.col("seq")).alias("file_name"), "url", "depth", "html"
    )
