"""Removal of word passages that stand more than once in a corpus.

Every window of ``length`` consecutive words gets a Rabin-Karp hash. Spark counts the
hashes, and the windows found more than once merge into maximal intervals that go.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.common import free_shuffles, split_words, staged, text_blocks
from kestrel.session import read_table

BASE = 0x9E3779B97F4A7C15
MIX = np.uint64(0xD6E8FEB86659FD93)

#: Words in the short windows that rule out most long ones before they are counted.
ANCHOR = 8

ROWS = "doc_id bigint, h bigint, first int, last int, n int"


def word_hashes(words: pa.Array) -> np.ndarray:
    coded = words.dictionary_encode()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
    return hashes[coded.indices.to_numpy()] if len(words) else np.empty(0, np.uint64)


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Polynomial hash, modulo 2^64, of each run of ``length`` word hashes.

    Doubles the width of a partial hash instead of rolling word by word, which gives
    the same polynomial in a few array operations. The last step mixes the bits.
    """
    size = max(0, len(hashes) - length + 1)
    done, covered = np.zeros(len(hashes), np.uint64), 0
    part, width = hashes, 1
    while covered < length:
        power = np.uint64(pow(BASE, width, 1 << 64))
        if length & width:
            joined = done[: len(done) - width] * power if covered else np.uint64(0)
            done, covered = joined + part[covered : covered + len(done) - width] if covered else part, covered + width
        part, width = part[:-width] * power + part[width:], 2 * width
    out = done[:size] * MIX
    return (out ^ (out >> np.uint64(32))) * MIX


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` values."""
    size, low, reach = len(values) - width + 1, values, 1
    while 2 * reach <= width:
        low, reach = np.minimum(low[:-reach], low[reach:]), 2 * reach
    return np.minimum(low[:size], low[width - reach : width - reach + size])


def runs(mask: np.ndarray, cuts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values, also parted before each true value of ``cuts``."""
    before = np.concatenate([[False], mask[:-1]])
    after = np.concatenate([mask[1:], [False]])
    cut = np.zeros(len(mask), bool) if cuts is None else cuts
    return np.flatnonzero(mask & (~before | cut)), np.flatnonzero(mask & (~after | np.concatenate([cut[1:], [True]]))) + 1


def rows_of(ids: pa.Array, owner: np.ndarray, base: np.ndarray, keys: np.ndarray, first: np.ndarray, last: np.ndarray) -> pa.RecordBatch:
    """A row for each keyed run of windows, those with the same key in this block told apart.

    A key that the block holds twice is known to repeat: one row carries it with a
    count of two, for the other blocks. The further rows need no answer, so they get keys
    of their own, and a passage with millions of copies never meets in one task.
    """
    order = np.argsort(keys, kind="stable")
    again = np.zeros(len(keys), bool)
    again[order[1:]] = keys[order[1:]] == keys[order[:-1]]
    twice = again.copy()
    twice[order[:-1]] |= again[order[1:]]
    docs = owner[first]
    own = (keys + first.astype(np.uint64) * np.uint64(BASE)) * MIX + docs.astype(np.uint64)
    columns = [
        ids.take(pa.array(docs)), pa.array(np.where(again, own, keys).view(np.int64)),
        pa.array((first - base[docs]).astype(np.int32)), pa.array((last - base[docs]).astype(np.int32)),
        pa.array(np.where(twice, 2, 1).astype(np.int32)),
    ]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "h", "first", "last", "n"])


def keyed_windows(length: int, screen: bool):
    """Map texts to rows of ``ROWS``: windows ``first`` up to ``last`` of a document share key ``h``.

    With ``screen``, the key is that of the window's anchor, its short window with the least
    hash, and all windows around one anchor make one row. Equal windows have equal
    anchors, so windows whose anchor stands in one place only cannot repeat. Without it,
    each window inside the document's ``spans`` makes a row under its own hash.
    """

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            words, counts = split_words(block.column("text"))
            base = np.concatenate([[0], np.cumsum(counts)])[:-1]
            total = int(counts.sum())
            if total < length:
                continue
            owner = np.repeat(np.arange(len(counts)), counts)
            hashes = word_hashes(words)
            fits = owner[: total - length + 1] == owner[length - 1 :]
            if screen:
                short = min(ANCHOR, length)
                marks = window_hashes(hashes, short)
                low = np.uint64((1 << 24) - 1)
                places = np.arange(len(marks), dtype=np.uint64)
                if len(marks) > int(low):
                    low = np.uint64((1 << 32) - 1)
                place = (sliding_min((marks & ~low) | places, length - short + 1) & low).astype(np.int64)
                moved = np.concatenate([[True], place[1:] != place[:-1]]) | np.concatenate([[True], owner[1 : len(place)] != owner[: len(place) - 1]])
                first, last = runs(fits, moved)
                keys = marks[place[first]]
            else:
                edge = np.zeros(total + 1, np.int32)
                spans = block.column("spans")
                held = np.repeat(base, np.diff(spans.offsets.to_numpy()))
                flat = spans.flatten()
                np.add.at(edge, held + flat.field("first").to_numpy(), 1)
                np.add.at(edge, held + flat.field("last").to_numpy(), -1)
                first = np.flatnonzero(fits & (np.cumsum(edge)[: len(fits)] > 0))
                last = first + 1
                keys = window_hashes(hashes, length)[first]
            if len(first):
                yield rows_of(block.column("doc_id"), owner, base, keys, first, last)

    return keyed


def repeating(rows: DataFrame, what: Column) -> DataFrame:
    """``(doc_id, spans)``: ``what`` of each document's rows whose key is counted more than once."""
    total = F.sum("n").over(Window.partitionBy("h"))
    return rows.withColumn("n", total).where("n > 1").groupBy("doc_id").agg(F.collect_list(what).alias("spans"))


def repeated_windows(docs: DataFrame, length: int = 35) -> DataFrame:
    """``(doc_id, starts)``: where windows of ``length`` words start that also start elsewhere.

    A window counts as repeated wherever its other copy stands, the same document included.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    likely = staged(repeating(texts.mapInArrow(keyed_windows(length, True), ROWS), F.struct("first", "last")), "passage-anchors")
    free_shuffles(spark)
    narrowed = texts.join(likely.withColumnRenamed("doc_id", "id"), F.col("doc_id").eqNullSafe(F.col("id"))).drop("id")
    found = repeating(narrowed.mapInArrow(keyed_windows(length, False), ROWS), F.col("first"))
    found = staged(found.withColumnRenamed("spans", "starts"), "passages")
    free_shuffles(spark)
    return found


def drop_repeated(docs: DataFrame, length: int = 35) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept_text)``: each text without its repeated passages.

    Words are runs of characters other than ASCII white space, and the kept ones are joined by
    single spaces. Null, empty and short texts lose nothing. ``doc_id`` names a document:
    rows that share one, or have none, should hold the same text, and share what is removed.
    """
    starts = repeated_windows(docs, length).withColumnRenamed("doc_id", "id")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    joined = texts.join(starts, F.col("doc_id").eqNullSafe(F.col("id")), "left").drop("id")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            out = []
            for k, text in enumerate(block.column("text").to_pylist()):
                words, at = (text or "").encode().split(), block.column("starts")[k].values
                kept = words
                if at is not None and len(words) >= length:
                    edge = np.zeros(len(words) + 1, np.int32)
                    places = np.minimum(at.to_numpy(), len(words) - length)
                    np.add.at(edge, places, 1)
                    np.add.at(edge, places + length, -1)
                    kept = list(compress(words, (np.cumsum(edge) == 0).tolist()))
                out.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
            n, removed, kept = zip(*out)
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_text"],
            )

    return joined.mapInArrow(cut, "doc_id bigint, n_words bigint, n_removed bigint, kept_text string")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document in ``documents`` once passages of 35 repeated words go."""
    kept = drop_repeated(read_table(spark, tables_dir, "documents"), 35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
