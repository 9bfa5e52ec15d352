"""The follower edge log: one ``FOLLOWED FOLLOWER`` line per follow.

A line is split at its first space. The part before must be a 64-bit id, or the
line is bad; the part after is the follower id when it parses, else null, and the
line still counts. Re-delivered rows repeat a ``line_no`` with the same values,
so each ``line_no`` is kept once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.parse import after_first, before_first, parse_int64

EDGE_COLUMNS = ["line_no", "user_id", "follower_id", "followed_at", "arrived_at"]


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``user_id``, ``follower_id`` and ``reason`` (null for a good line)."""
    line = F.col("line")
    user_part = before_first(line, " ")
    follower_part = after_first(line, " ")
    user_id = parse_int64(user_part)
    reason = (
        F.when(line.isNull() | (line == ""), F.lit("empty line"))
        .when(user_part == "", F.lit("leading space"))
        .when(user_part.startswith("#"), F.lit("comment marker"))
        .when(user_part.rlike("\\A[0-9]+\\z") & user_id.isNull(), F.lit("user id out of range"))
        .when(user_id.isNull(), F.lit("user id not an integer"))
    )
    return lines.withColumns(
        {"user_id": user_id, "follower_id": parse_int64(follower_part), "reason": reason}
    )


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Keep one row per ``line_no``; re-delivered copies carry the same values."""
    return lines.dropDuplicates(["line_no"])


def follow_edges(lines: DataFrame) -> DataFrame:
    """Counted lines as edges: ``line_no, user_id, follower_id, followed_at, arrived_at``.

    Copies of a line parse alike, so lines are parsed and filtered before the
    de-duplication, whose shuffle then carries fixed-width ids and times
    instead of the raw text.
    """
    parsed = parse_lines(lines)
    return distinct_lines(parsed.where(F.col("reason").isNull()).select(*EDGE_COLUMNS))


def bad_lines(lines: DataFrame) -> DataFrame:
    """Distinct lines whose user part does not parse, with the raw line and a reason."""
    parsed = parse_lines(lines)
    return distinct_lines(
        parsed.where(F.col("reason").isNotNull()).select("line_no", "line", "source_file", "reason")
    )


def edge_list_scan(spark: SparkSession, path: str, sep: str = " ", strict: bool = True) -> DataFrame:
    """Read edge-list text files (``followed<sep>follower`` per line) as edges.

    With ``strict`` a line whose user part does not parse raises; otherwise it
    is dropped. The follower becomes null when it does not parse.
    """
    raw = spark.read.text(path)
    value = F.col("value")
    user_part = before_first(value, sep)
    user_id = parse_int64(user_part)
    if strict:
        user_id = F.when(
            user_id.isNotNull(), user_id
        ).otherwise(F.raise_error(F.concat(F.lit("bad edge line: "), value)))
    edges = raw.select(
        user_id.alias("user_id"), parse_int64(after_first(value, sep)).alias("follower_id")
    )
    return edges.where(F.col("user_id").isNotNull())
