"""Text sinks and their readers: key/value lines, labelled values, index lines
and cluster labels. Readers take a fixed schema and fail on a bad line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def placed_lines(spark: SparkSession, path: str, line_sep: str | None = None) -> DataFrame:
    """Lines of all text files below ``path``, with what it takes to put them in order again.

    Large files are read in pieces by several tasks. ``file`` is the path of the line's file and ``piece`` where its piece
    starts there; ``place`` rises by one from line to line within a piece. Lines of only white space are left out before they
    are counted. Columns of folders named ``column=value`` are kept.
    """
    reader = spark.read.option("lineSep", line_sep) if line_sep else spark.read
    lines = reader.text(path)
    kept = lines.select(
        "*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("piece")
    ).where(F.col("value").rlike("\\S"))
    return kept.withColumn("place", F.monotonically_increasing_id())


def line_numbers(lines: DataFrame, within: list[str], name: str) -> DataFrame:
    """Add ``name`` to lines of ``placed_lines``: their number from 0 on within equal ``within``, files in path order.

    Each piece of a file knows the order of its own lines. Only the number of lines of each piece, one row each,
    meets in a window and is joined to shift them.
    """
    pieces = lines.groupBy(*within, "file", "piece").agg(F.count(F.lit(1)).alias("_n"), F.min("place").alias("_first"))
    earlier = Window.partitionBy(*within).orderBy("file", "piece").rowsBetween(Window.unboundedPreceding, -1)
    shifts = pieces.select(
        "file", "piece", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift")
    )
    return lines.join(shifts, ["file", "piece"]).withColumn(name, F.col("place") + F.col("_shift")).drop("_shift")


def kv_text_sink(df: DataFrame, path: str, sep: str = "\t", order_by: list[str] | None = None) -> None:
    """Write each row as its columns joined by ``sep``, no header. A null is an empty field.

    With ``order_by`` the files are range-partitioned and sorted, so reading
    ``part-00000``, ``part-00001``, ... in name order gives the rows in order.
    """
    if order_by:
        df = df.orderBy(*order_by)
    line = F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns])
    df.select(line.alias("value")).write.mode("overwrite").text(path)


def kv_text_read(spark: SparkSession, path: str, schema: StructType | str, sep: str = "\t") -> DataFrame:
    """Read ``sep``-separated lines with a fixed schema; an unparsable line raises."""
    return (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("header", "false")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def labelled_value_sink(df: DataFrame, column: str, path: str, sep: str = "\t") -> None:
    """Write a one-row result as the single line ``column<sep>value``."""
    value = F.coalesce(F.col(column).cast("string"), F.lit("null"))
    df.select(F.concat(F.lit(column + sep), value).alias("value")).coalesce(1).write.mode(
        "overwrite"
    ).text(path)


def labelled_value_read(spark: SparkSession, path: str, column: str, dtype: str, sep: str = "\t") -> DataFrame:
    """Read back a line written by ``labelled_value_sink``."""
    raw = kv_text_read(spark, path, f"label string, value string", sep)
    checked = raw.select(
        F.when(F.col("label") == column, F.col("value")).otherwise(
            F.raise_error(F.concat(F.lit("unexpected label: "), F.col("label")))
        ).alias("value")
    )
    return checked.select(
        F.when(F.col("value") == "null", F.lit(None)).otherwise(F.col("value")).cast(dtype).alias(column)
    )


def index_text_sink(index: DataFrame, path: str) -> None:
    """Write ``word<TAB>[<doc_id, score>, ...]`` lines in word order, scores to six places."""
    entries = F.transform(
        "postings",
        lambda p: F.format_string("<%d, %.6f>", p["doc_id"], p["score"]),
    )
    line = F.concat(F.col("word"), F.lit("\t["), F.array_join(entries, ", "), F.lit("]"))
    index.orderBy("word").select(line.alias("value")).write.mode("overwrite").text(path)


def index_lines(index: DataFrame) -> DataFrame:
    """``line``: ``(word, [<doc_id, score>, <doc_id, score>])`` for each word, scores with six places, in word order."""
    def entry(posting):
        score = F.format_string("%.6f", posting["score"])
        return F.concat(F.lit("<"), posting["doc_id"], F.lit(", "), F.when(score == "-0.000000", "0.000000").otherwise(score), F.lit(">"))

    entries = F.array_join(F.transform("postings", entry), ", ")
    return index.orderBy("word").select(F.concat(F.lit("("), "word", F.lit(", ["), entries, F.lit("])")).alias("line"))


def cluster_labels_sink(assignments: DataFrame, path: str) -> None:
    """Write one cluster id per line, in ``point_id`` order."""
    assignments.orderBy("point_id").select(
        F.col("cluster_id").cast("string").alias("value")
    ).write.mode("overwrite").text(path)
