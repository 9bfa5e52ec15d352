"""Removal of lines that nearly repeat an earlier line of the corpus.

An exact set-similarity join. The distinct words of a line are put in order of rarity. Two lines
with a Jaccard similarity of the threshold or more then share two neighbouring words in the first places
(prefix filter), so lines meet only on those, if their sizes (length filter) and sketches still allow the
similarity. It is then computed in full. Two words rarely meet by chance, so the lines compared grow with the corpus and not with its square.

Words are compared by codes of 32 bits to keep the join small. Lines that differ only in words with equal codes are told
apart by a hash of 64 bits. In other pairs, a code shared by chance (once in some ten million pairs of lines) can
count as one more shared word.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.common import SPACE, free_shuffles, renamed, staged
from kestrel.session import read_table, remove_own_path

#: Words are counted in this many buckets, a table of fixed size whatever the vocabulary.
BUCKETS = 1 << 16

#: The order of lines: that of ``doc_id``, nulls first, and of the lines of a document.
PLACE = ["doc_id", "line_no", "id"]


def word_hashes(line: Column) -> Column:
    """64-bit hashes of the distinct words of a line."""
    return F.array_remove(F.array_distinct(F.transform(F.split(line, SPACE), lambda w: F.xxhash64(w))), F.xxhash64(F.lit("")))


def short_code(word_hash: Column) -> Column:
    """The 32 bits that stand for a word where lines are joined."""
    return F.shiftright(word_hash, 32).cast("int")


def rarity(docs: DataFrame) -> Column:
    """Array with the class of each word bucket, the binary digits of its count, shifted past the codes."""
    words = docs.select(F.explode(F.split("text", SPACE)).alias("word"))
    counts = words.groupBy(short_code(F.xxhash64("word")).bitwiseAND(BUCKETS - 1).alias("bucket")).count()
    classes = [0] * BUCKETS
    for bucket, count in counts.collect():
        classes[bucket] = count.bit_length() << 33
    return F.from_json(F.lit(json.dumps(classes)), "array<bigint>")


def by_rarity(codes: Column, classes: Column) -> Column:
    """The codes in order of rarity, ties in the order of the codes."""
    keys = F.sort_array(F.transform(codes, lambda c: F.coalesce(F.get(classes, c.bitwiseAND(BUCKETS - 1)), F.lit(0).cast("long")) + c))
    return F.transform(keys, lambda k: F.shiftright(F.shiftleft(k, 32), 32).cast("int"))


def least_shared(size: Column, percent: int) -> Column:
    """Words that two lines must share if their sizes add up to ``size``."""
    return F.ceil(F.lit(percent) * size / (100 + percent))


def distinct_lines(docs: DataFrame) -> DataFrame:
    """``(id, doc_id, line_no, n, lower, upper, codes, words)``: the first line with each set of words, whose hash is ``words``.

    ``lower`` and ``upper`` are a sketch of 128 bits. Each is the parity of the codes that fall on it, so two sets differ in at
    least as many words as their sketches do in bits.
    """
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    hashed = lines.select("doc_id", "line_no", word_hashes(F.col("line")).alias("hashes"))
    codes = by_rarity(F.transform("hashes", short_code), rarity(docs))
    ordered = hashed.select("doc_id", "line_no", codes.alias("codes"), F.xxhash64(F.sort_array("hashes")).alias("words"))
    same = Window.partitionBy("words").orderBy("doc_id", "line_no")
    first = ordered.withColumn("place", F.row_number().over(same))
    # Lines without words are dropped last: an earlier filter would compute the codes twice.
    first = first.where((F.col("place") == 1) & (F.size("codes") > 0))

    def parity(upper: bool) -> Column:
        return F.aggregate(
            F.filter("codes", lambda c: (c.bitwiseAND(64) > 0) == upper), F.lit(0).cast("long"),
            lambda bits, c: bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), c.bitwiseAND(63))),
        )

    return first.select(
        F.monotonically_increasing_id().alias("id"), "doc_id", "line_no", F.size("codes").alias("n"),
        parity(False).alias("lower"), parity(True).alias("upper"), "codes", "words",
    )


def may_match(a: str, b: str, percent: int) -> Column:
    """Whether sizes and sketches of two lines allow the similarity."""
    size = F.col(f"{a}.n") + F.col(f"{b}.n")
    differ = sum(F.bit_count(F.col(f"{a}.{c}").bitwiseXOR(F.col(f"{b}.{c}"))) for c in ("lower", "upper"))
    return (
        (F.least(f"{a}.n", f"{b}.n") * 100 >= F.greatest(f"{a}.n", f"{b}.n") * percent)
        & (differ <= size - 2 * least_shared(size, percent))
    )


def later_of(pairs: DataFrame, lines: DataFrame, percent: int, made: list[str]) -> DataFrame:
    """``(id)`` of the later line of each distinct pair ``(x, y)`` that is as similar as asked.

    The codes of the few lines in a pair are set apart first, so that the others move once at most.
    """
    pairs = staged(pairs, "line-pairs", made)
    free_shuffles(lines.sparkSession)
    ids = pairs.select(F.explode(F.array("x", "y")).alias("id")).distinct()
    met = staged(lines.select("id", "doc_id", "line_no", "codes", "words").join(ids, "id", "left_semi"), "paired-lines", made)
    free_shuffles(lines.sparkSession)
    x, y = (
        met.select(F.col("id").alias(k), F.struct(*PLACE).alias(f"at_{k}"), F.col("codes").alias(f"codes_{k}"), F.col("words").alias(f"words_{k}"))
        for k in "xy"
    )
    shared = F.size(F.array_intersect("codes_x", "codes_y"))
    size = F.size("codes_x") + F.size("codes_y")
    # Lines with equal codes but other words differ in a word whose code is shared by chance.
    chance = ((2 * shared == size) & (F.col("words_x") != F.col("words_y"))).cast("int")
    similar = shared - chance >= least_shared(size, percent)
    later = F.when(F.col("at_x") > F.col("at_y"), F.col("x")).otherwise(F.col("y"))
    return pairs.join(x, "x").join(y, "y").where(similar).select(later.alias("id")).distinct()


def shared_keys(percent: int) -> Column:
    """Keys of a line, of which any two similar lines have one in common.

    A key is a word and the next one in order of rarity. A word that only one of two lines has parts two such neighbours in the other and
    takes two from its own, so a line needs two keys for each word that it can have alone, and one more. Below 75%, every
    neighbour may be parted, and the keys are single words.
    """
    n, spare = F.col("n"), (100 - percent) * F.col("n")
    if percent < 75:
        return F.slice("codes", 1, (F.floor(spare / 100) + 1).cast("int")).cast("array<bigint>")
    first = F.slice("codes", 1, F.least(F.floor(2 * spare / 100) + 1, n - 1).cast("int"))
    return F.transform(first, lambda c, i: F.call_function("shiftleft", c.cast("long"), F.lit(32)) + F.get("codes", i + 1))


def shared_lines(lines: DataFrame, percent: int, made: list[str]) -> DataFrame:
    """``(key, id, doc_id, line_no, n, lower, upper)`` for each key that two lines or more have.

    Most keys belong to one line only. They are dropped first, so what the joins need to know of a line goes with few.
    """
    keys = lines.select("id", F.explode(shared_keys(percent)).alias("key"))
    times = F.count(F.lit(1)).over(Window.partitionBy("key"))
    keys = staged(keys.withColumn("times", times).where("times > 1").drop("times"), "shared-keys", own := [])
    free_shuffles(lines.sparkSession)
    shared = staged(keys.join(lines.select(*PLACE, "n", "lower", "upper"), "id"), "shared-lines", made)
    remove_own_path(lines.sparkSession, own.pop())
    return shared


def near_leaders(keys: DataFrame, lines: DataFrame, percent: int, made: list[str]) -> DataFrame:
    """Lines similar to the first line with one of their keys.

    This settles nearly all copies of a much-changed line in one comparison for each key, so that the join
    that follows doesn't meet every copy with every other.
    """
    about = ("id", "n", "lower", "upper")
    same = Window.partitionBy("key").orderBy(*PLACE).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    met = keys.select(F.struct(*about).alias("a"), F.struct(*[F.first(c).over(same).alias(c) for c in about]).alias("b"))
    pairs = met.where((F.col("a.id") != F.col("b.id")) & may_match("a", "b", percent))
    return later_of(pairs.select(F.col("a.id").alias("x"), F.col("b.id").alias("y")).distinct(), lines, percent, made)


def near_others(keys: DataFrame, lines: DataFrame, percent: int, made: list[str]) -> DataFrame:
    """Lines whose keys are ``open`` that are similar to any earlier line."""
    a, b = keys.alias("a"), keys.alias("b")
    # Both sides use the same columns and have no filter of their own, or each would take a shuffle.
    earlier = (F.col("a.open") | F.col("b.open")) & F.when(F.col("b.open"), F.struct(*[f"a.{c}" for c in PLACE]) < F.struct(*[f"b.{c}" for c in PLACE]))
    met = a.join(b, F.col("a.key") == F.col("b.key")).where(earlier & may_match("a", "b", percent))
    return later_of(met.select(F.col("a.id").alias("x"), F.col("b.id").alias("y")).distinct(), lines, percent, made)


def unmatched_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``(doc_id, line_no)`` of the lines with a word that match no earlier line.

    Lines match if the Jaccard similarity of their sets of words is ``percent`` or more; the order is that
    of ``doc_id``, nulls first, and of the lines of a document. A line also goes if what it matches goes.
    """
    spark, made = docs.sparkSession, []
    lines = staged(distinct_lines(docs), "lines", made)
    free_shuffles(spark)
    keys = shared_lines(lines, percent, all_keys := [])
    free_shuffles(spark)
    led = staged(near_leaders(keys, lines, percent, made), "led-lines", made)
    free_shuffles(spark)
    marked = keys.join(led.withColumn("done", F.lit(True)), "id", "left").withColumn("open", F.col("done").isNull()).drop("done")
    # Written, so that both sides of the next join share one shuffle.
    marked = staged(marked, "marked-lines", made)
    remove_own_path(spark, all_keys.pop())
    free_shuffles(spark)
    met = staged(near_others(marked, lines, percent, made), "met-lines", made)
    free_shuffles(spark)
    kept = staged(lines.select("id", "doc_id", "line_no").join(led.union(met), "id", "left_anti").drop("id"), "kept-lines")
    free_shuffles(spark)
    for path in made:
        remove_own_path(spark, path)
    return kept


def drop_matching_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` with later matches of lines cut from ``text``; other columns and all rows stay.

    Lines without words stay. Null texts stay null, and a text that loses all its lines is empty. Rows that share
    an id, or have none, count as one document: equal rows keep the same lines.
    """
    kept = unmatched_lines(docs, percent).groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("line_no").alias("_kept"))
    joined = renamed(docs, "doc_id", "text").join(kept, F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    lines = F.split("text", "\n")
    gone = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.coalesce("_kept", F.array().cast("array<int>")))
    wordless = "\\A[ \\t\\x0B\\f\\r]*\\z"
    # The one-element array names what is gone, so that it is found once for all lines.
    text = F.get(
        F.transform(
            F.array(gone),
            lambda g: F.array_join(F.filter(lines, lambda line, i: ~F.array_contains(g, i) | line.rlike(wordless)), "\n"),
        ),
        0,
    )
    return joined.withColumn("text", text).drop("_id", "_kept").toDF(*docs.columns)


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document of ``documents`` without the lines that nearly repeat an earlier one."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", F.size(F.split("text", "\n")).alias("n_lines"))
    return drop_matching_lines(docs).select("doc_id", "n_lines", "text")
