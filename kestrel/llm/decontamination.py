"""Search for short test items inside long documents.

Items are partitioned by size. Each partition keeps as many of an item's least shingle
hashes (its MinHash sketch) as containment in a document needs: a document that lacks all
of them lacks too many shingles. So the search misses no item, and the exact
containment of each item found is then verified on its shingles.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.common import staged
from kestrel.session import read_table

#: Characters that part words here: all but letters and digits, so that punctuation and line breaks don't matter.
GAPS = "[^\\p{L}\\p{N}]+"

#: Scripts written without spaces, each letter of which counts as a word.
UNSPACED = "([\\p{IsHan}\\p{IsHiragana}\\p{IsKatakana}\\p{IsThai}\\p{IsLao}\\p{IsKhmer}\\p{IsMyanmar}])"


def runs_of(values: Column, sizes: list[int], join: Callable[[Column], Column]) -> Column:
    """``join`` of each run of neighbours in an array, for each of the ``sizes``.

    The outer one-element array names the values, so that they are computed once for all runs.
    """

    def runs(v: Column, size: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(v) - size + 1, F.lit(1)))
        return F.when(F.size(v) >= size, F.transform(starts, lambda i: join(F.slice(v, i, size))))

    def every(v: Column) -> Column:
        return runs(v, sizes[0]) if len(sizes) == 1 else F.flatten(F.array_compact(F.array(*[runs(v, k) for k in sizes])))

    return F.get(F.transform(F.array(values), every), 0)


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(F.regexp_replace(F.lower(text), UNSPACED, " $1 "), GAPS), "")


def shingle_hashes(words: Column, sizes: list[int]) -> Column:
    """Hashes of the runs of words, repeats included."""
    return runs_of(F.transform(words, lambda w: F.xxhash64(w)), sizes, F.xxhash64)


def shingles(words: Column, sizes: list[int]) -> Column:
    """The distinct runs of words, as strings."""
    return F.array_distinct(runs_of(words, sizes, lambda run: F.array_join(run, " ")))


def of_item(shingled: Callable[[Column, list[int]], Column], size: int) -> Column:
    """The shingles of an item's ``words``; one of fewer than ``size`` words is a single shingle."""
    length = F.least(F.size("words"), F.lit(size))
    return F.coalesce(*[F.when(length == k, shingled(F.col("words"), [k])) for k in range(size, 0, -1)])


def sketches(items: DataFrame, size: int, containment: float) -> DataFrame:
    """``(item, h)``: the least hashes of each item, as many as its size partition needs.

    Partitions double in size. Of ``n`` shingles a match may lack up to
    ``(1 - containment) * n``, so one hash more than the largest item of the partition may
    lack always leaves one that the document has.
    """
    sets = items.select("item", F.array_distinct(of_item(shingle_hashes, size)).alias("hashes")).where("hashes is not null")
    largest = F.pow(F.lit(2.0), F.ceil(F.log2(F.size("hashes"))))
    depth = F.floor(F.lit(1 - containment + 1e-9) * largest).cast("int") + 1
    return sets.select("item", F.explode(F.slice(F.sort_array("hashes"), 1, depth)).alias("h"))


def row_key(id_column: str) -> Column:
    """Tells rows apart that have no id."""
    return F.xxhash64(id_column, "text")


def matches(docs: DataFrame, items: DataFrame, size: int, containment: float) -> DataFrame:
    """``contained_items`` with the ``row_key`` of the document as ``row``."""
    items = items.select("item_id", "text").distinct().select("item_id", row_key("item_id").alias("item"), words_of(F.col("text")).alias("words"))
    # Documents are cut into shingles of the lengths that items have: at most ``size`` different ones.
    lengths = items.select(F.least(F.size("words"), F.lit(size)).alias("n")).where("n > 0").distinct().collect()
    sizes = sorted(r.n for r in lengths) or [size]
    texts = docs.select("doc_id", row_key("doc_id").alias("row"), "text")
    hits = (
        texts.select("doc_id", "row", F.explode(shingle_hashes(words_of(F.col("text")), sizes)).alias("h"))
        .join(sketches(items, size, containment), "h").select("doc_id", "row", "item").distinct()
    )
    hits = staged(hits, "item-hits")
    whole = items.select("item_id", "item", of_item(shingles, size).alias("wanted")).where("wanted is not null")
    # The texts of the few documents with a hit are shingled once each, then met with their items.
    marked = hits.groupBy(F.col("doc_id").alias("id"), F.col("row").alias("hit")).agg(F.collect_set("item").alias("found_items"))
    found = (
        texts.join(marked, (F.col("row") == F.col("hit")) & F.col("doc_id").eqNullSafe(F.col("id")))
        .select("doc_id", "row", "found_items", F.explode(shingles(words_of(F.col("text")), sizes)).alias("shingle"))
        .join(whole.select("item_id", "item", F.size("wanted").alias("n_shingles"), F.explode("wanted").alias("shingle")), "shingle")
        .where(F.array_contains("found_items", F.col("item")))
        .groupBy("doc_id", "row", "item_id", "item", "n_shingles").agg(F.count_distinct("shingle").alias("n_found"))
    )
    return found.withColumn("containment", F.col("n_found") / F.col("n_shingles")).where(
        F.col("n_found") >= F.lit(containment - 1e-9) * F.col("n_shingles")
    )


def contained_items(docs: DataFrame, items: DataFrame, size: int = 5, containment: float = 0.8) -> DataFrame:
    """``(doc_id, item_id, n_shingles, n_found, containment)`` for each item found in a document.

    An item is found if at least ``containment`` of its distinct shingles of ``size`` words
    stand in the document, or all of its words in a row if it has fewer. Items and texts without words, null ones included,
    match nothing. Repeated items are reported under each of their ids, repeated rows once. Rows without an id stay apart.
    """
    return matches(docs, items, size, containment).select("doc_id", "item_id", "n_shingles", "n_found", "containment")


def without_items(docs: DataFrame, items: DataFrame, least_words: int = 3) -> DataFrame:
    """The rows of ``docs`` that hold none of the items, with their columns unchanged.

    Items of fewer than ``least_words`` words stand in clean texts by chance and don't count.
    """
    found = matches(docs, items.where(F.size(words_of(F.col("text"))) >= least_words), 5, 0.8)
    leaks = found.select(F.col("doc_id").alias("id"), "row").distinct()
    same = (F.xxhash64(docs["doc_id"], docs["text"]) == leaks["row"]) & docs["doc_id"].eqNullSafe(leaks["id"])
    return docs.join(leaks, same, "left_anti")


def benchmark_decontamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every item of ``benchmark`` that a document of ``documents`` holds."""
    return contained_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
