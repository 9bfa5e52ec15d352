"""Wiki XML pages: one ``<page>`` element per fragment, or whole dump files.

Pages are parsed with Spark's ``from_xml``, which decodes entities and keeps
white space. A page's id is the ``<id>`` directly inside ``<page>``; its text is
the body of its last ``<revision>``'s ``<text>``, empty when self-closing. When a
page appears in several fragments, the one with the latest ``dumped_at`` wins,
ties going to the larger ``fragment_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.sources import text_io

PAGE_SCHEMA = (
    "id string, title string, "
    "revision array<struct<id:string, timestamp:string, text:string>>"
)
XML_OPTIONS = {"ignoreSurroundingSpaces": "false", "mode": "PERMISSIVE"}
DOC_COLUMNS = ["doc_id", "title", "text", "dump_name"]


def parse_pages(fragments: DataFrame) -> DataFrame:
    """Parse ``xml`` into ``doc_id``, ``title`` and ``revisions``; keep the other columns.

    ``doc_id`` is null when the page id is missing or not an integer.
    """
    page = F.from_xml(F.col("xml"), PAGE_SCHEMA, XML_OPTIONS)
    parsed = fragments.withColumn("page", page)
    page_id = F.trim(F.col("page.id"))
    return parsed.withColumns(
        {
            "doc_id": F.when(page_id.rlike("\\A[0-9]+\\z"), page_id.try_cast("bigint")),
            "title": F.col("page.title"),
            "revisions": F.col("page.revision"),
        }
    ).drop("page")


def last_revision_text(revisions) -> F.Column:
    """Body of the last revision's text, empty when absent or self-closing."""
    return F.coalesce(F.element_at(revisions, -1)["text"], F.lit(""))


def newest(pages: DataFrame, order: list[str], values: list[str]) -> DataFrame:
    """``doc_id`` and ``values`` of the page copy that comes last in ``order``, one row per page.

    Pages are hash-partitioned by ``doc_id`` into the session's shuffle
    partition count before the grouping, which then needs no further
    exchange. The explicit count keeps adaptive execution from merging the
    result into a few byte-sized partitions: the per-document work that
    follows (tokenizing, substring counts) is CPU-bound, not I/O-bound.
    Only the text of each copy's last revision is shuffled.
    """
    last = pages.withColumn("text", last_revision_text(F.col("revisions")))
    good = last.where(F.col("doc_id").isNotNull()).select("doc_id", *order, *[v for v in values if v not in order])
    partitions = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chosen = good.repartition(partitions, "doc_id").groupBy("doc_id").agg(
        F.max_by(F.struct(*values), F.struct(*order)).alias("d")
    )
    return chosen.select("doc_id", "d.*")


def latest_documents(pages: DataFrame) -> DataFrame:
    """One row per ``doc_id`` from its newest fragment: ``doc_id, title, text, dump_name``."""
    return newest(pages, ["dumped_at", "fragment_id"], ["title", "text", "dump_name"])


def wiki_documents(fragments: DataFrame) -> DataFrame:
    """Documents of a fragment table ``(fragment_id, dump_name, dumped_at, xml)``."""
    return latest_documents(parse_pages(fragments))


def unparsable_fragments(fragments: DataFrame) -> DataFrame:
    """Fragments without a parsable page id, with a reason."""
    return (
        parse_pages(fragments)
        .where(F.col("doc_id").isNull())
        .select("fragment_id", "dump_name", "xml", F.lit("no parsable page id").alias("reason"))
    )


def revisions(fragments: DataFrame) -> DataFrame:
    """Every revision: ``rev_id, doc_id, rev_time, text_chars, dump_name``.

    A revision id seen in several fragments is kept from the newest one.
    """
    pages = parse_pages(fragments).where(F.col("doc_id").isNotNull())
    exploded = pages.select(
        "doc_id", "dump_name", "dumped_at", "fragment_id", F.explode("revisions").alias("r")
    )
    rev_id = F.trim(F.col("r.id"))
    rows = exploded.select(
        F.when(rev_id.rlike("\\A[0-9]+\\z"), rev_id.try_cast("bigint")).alias("rev_id"),
        "doc_id",
        F.try_to_timestamp(F.trim(F.col("r.timestamp"))).alias("rev_time"),
        F.length(F.coalesce(F.col("r.text"), F.lit(""))).cast("bigint").alias("text_chars"),
        "dump_name",
        "dumped_at",
        "fragment_id",
    ).where(F.col("rev_id").isNotNull())
    chosen = rows.groupBy("rev_id").agg(
        F.max_by(
            F.struct("doc_id", "rev_time", "text_chars", "dump_name"),
            F.struct("dumped_at", "fragment_id"),
        ).alias("v")
    )
    return chosen.select("rev_id", "v.doc_id", "v.rev_time", "v.text_chars", "v.dump_name")


def wiki_xml_scan(spark: SparkSession, path: str) -> DataFrame:
    """Every page of the wiki XML dump files below ``path``: ``xml``, its place and the columns of its folders.

    Records end at ``</page>``, so one large file is read by many tasks. ``file``, ``piece`` and ``place`` give the order of
    the pages, as ``text_io.placed_lines`` says. Bodies in a dump are entity-escaped, so the tags
    of a page occur nowhere else.
    """
    records = text_io.placed_lines(spark, path, "</page>")
    start = F.regexp_instr("value", F.lit("<page[\\s>]"))
    cut = F.concat(F.substr("value", start), F.lit("</page>"))
    return records.where(start > 0).withColumn("xml", cut).drop("value")


def dump_documents(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, title, text, file_id``: the newest copy of every page in whole dump files.

    Files lie in folders ``dumped_at=<microseconds>/file_id=<id>`` below ``path``. The newest copy is the last one in the
    file of the latest dump, ties going to the larger ``file_id``, whatever the times of its revisions.
    """
    pages = parse_pages(wiki_xml_scan(spark, path)).withColumn("file_id", F.col("file_id").cast("long"))
    return newest(pages, ["dumped_at", "file_id", "piece", "place"], ["title", "text", "file_id"])
