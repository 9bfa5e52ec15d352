"""Near-duplicate documents by SimHash fingerprints, compared as bit planes.

A task stores the fingerprints of a block vertically: plane ``b`` holds bit ``b`` of all
of them, 64 to a machine word. One pass over the planes updates the distances to all
fingerprints at once with carry-save counters that only tell 0, 1, 2 and more.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.common import free_shuffles, renamed, staged, text_blocks
from kestrel.operators.graph import connected_components
from kestrel.session import read_table

#: Fingerprints compared with each other at a time.
BLOCK = 512


def fingerprint(text: str | None, size: int = 3) -> int:
    """64-bit SimHash of the runs of ``size`` words, A-Z lower-cased, repeats included.

    A bit is set if it is set in over half of the shingles' XXH64 hashes. A text of fewer words is one
    shingle; one without words, or null, has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = ends[size - 1 :] if len(words) > size else ends[-1:]
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts.tolist(), last.tolist())), np.uint64, len(last)
    )
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[k : k + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, size: int = 3) -> DataFrame:
    """``(doc_id, fp)`` with the fingerprint as a signed long."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            fps = np.array([fingerprint(t, size) for t in block.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(fps.view(np.int64))], ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(hashed, "doc_id bigint, fp bigint")


def within(queries: np.ndarray, others: np.ndarray, radius: int, skip: np.ndarray | None = None) -> np.ndarray:
    """Matrix of which ``others`` differ from each query in at most ``radius`` bits.

    ``skip`` marks pairs that need no answer. A query whose pairs have all passed the
    radius or been skipped is abandoned, without a look at the planes that are left.
    """
    lanes = -(-len(others) // 64) * 64

    def packed(bits: np.ndarray) -> np.ndarray:
        wide = np.ones((len(bits), lanes), np.uint8)
        wide[:, : bits.shape[1]] = bits
        return np.packbits(wide, axis=1, bitorder="little").view(np.uint64)

    def bits_of(fps: np.ndarray) -> np.ndarray:
        return np.unpackbits(np.ascontiguousarray(fps).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")

    planes = packed(bits_of(others).T)
    asked = bits_of(queries).astype(np.uint64)
    over = packed(np.zeros((len(queries), len(others)), np.uint8) if skip is None else skip)
    near = np.zeros_like(over)
    rows = np.arange(len(queries))
    # Counters in binary that start so high that the radius fills them, and the next difference overflows.
    width = radius.bit_length()
    start = (1 << width) - 1 - radius
    counters = [np.full_like(over, ~np.uint64(0) if start >> k & 1 else np.uint64(0)) for k in range(width)]
    for b in range(64):
        carry = planes[b] ^ (np.uint64(0) - asked[rows, b])[:, None]
        for k, counter in enumerate(counters):
            counters[k], carry = counter ^ carry, counter & carry
        over |= carry
        if b % 4 == 3:
            live = (~over).any(axis=1)
            if not live.all():
                rows, over, counters = rows[live], over[live], [c[live] for c in counters]
                if not len(rows):
                    break
    near[rows] = ~over
    return np.unpackbits(near.view(np.uint8), axis=1, bitorder="little")[:, : len(others)].astype(bool)


def merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give the groups joined by the links ``a``-``b`` their least label."""
    while len(a):
        low = np.minimum(labels[a], labels[b])
        np.minimum.at(labels, labels[a], low)
        np.minimum.at(labels, labels[b], low)
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]
        open_ = labels[a] != labels[b]
        a, b = a[open_], b[open_]


def bucket_links(radius: int):
    """Map rows ``(key, fp)``, sorted by key, to links that join what is near within each key."""

    def linked(keys: np.ndarray, fps: np.ndarray) -> pa.RecordBatch:
        labels = np.arange(len(fps))
        ends = np.searchsorted(keys, keys, side="right")
        for start in range(0, len(fps), BLOCK):
            stop = min(start + BLOCK, len(fps))
            for other in range(start, int(ends[stop - 1]), BLOCK):
                block = fps[other : min(other + BLOCK, int(ends[stop - 1]))]
                skip = np.tri(stop - start, len(block), dtype=np.uint8) if other == start else None
                a, b = np.nonzero(within(fps[start:stop], block, radius, skip))
                merge(labels, a + start, b + other)
        moved = np.flatnonzero(labels != np.arange(len(fps)))
        return pa.RecordBatch.from_arrays(
            [pa.array(fps[moved].view(np.int64)), pa.array(fps[labels[moved]].view(np.int64))], ["src", "dst"]
        )

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, fps = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            keys = np.concatenate([keys, batch.column("key").to_numpy()])
            fps = np.concatenate([fps, batch.column("fp").to_numpy().view(np.uint64)])
            done = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0  # the last key may go on
            if done:
                yield linked(keys[:done], fps[:done])
                keys, fps = keys[done:], fps[done:]
        if len(keys):
            yield linked(keys, fps)

    return links


def near_groups(prints: DataFrame, radius: int = 2) -> DataFrame:
    """``(fp, component_id)``: the least ``doc_id`` that links of up to ``radius`` bits reach from ``fp``.

    Equal fingerprints are merged first. The 64 bits are cut into ``radius + 2`` parts; two
    fingerprints in reach agree in two parts at least, so only those that share a pair of parts
    are compared. A task passes on a spanning tree of the links it finds, not all of them.
    """
    first = staged(prints.groupBy("fp").agg(F.min("doc_id").alias("first")), "fingerprints")
    cuts = [round(k * 64 / (radius + 2)) for k in range(radius + 3)]
    part = [
        F.shiftrightunsigned("fp", a).bitwiseAND(F.lit((1 << (b - a)) - 1)) for a, b in zip(cuts, cuts[1:])
    ]
    keys = [F.xxhash64(F.lit(i), part[a], part[b]) for i, (a, b) in enumerate(combinations(range(len(part)), 2))]
    pairs = first.select(F.explode(F.array(*keys)).alias("key"), "fp").repartition("key").sortWithinPartitions("key")
    links = staged(pairs.mapInArrow(bucket_links(radius), "src bigint, dst bigint"), "fingerprint-links")
    roots = connected_components(links).select(F.col("node").alias("fp"), F.col("component_id").alias("root"))
    rooted = first.join(roots, "fp", "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return rooted.join(least, "root").select("fp", "component_id")


def near_duplicates(docs: DataFrame, size: int = 3, radius: int = 2) -> DataFrame:
    """``(doc_id, fp, component_id)`` for each row of ``docs``.

    Texts without words, null ones included, share fingerprint 0 and so form one group.
    """
    prints = staged(fingerprints(docs, size), "simhash")
    free_shuffles(docs.sparkSession)
    return prints.join(near_groups(prints, radius), "fp").select("doc_id", "fp", "component_id")


def keep_first(docs: DataFrame, size: int = 3, radius: int = 2) -> DataFrame:
    """One row of ``docs`` from each group of near duplicates, that of the least ``doc_id``.

    Rows equal in id and text count as one. Rows without an id share one that comes before all
    others, so they aren't told apart: all of them stay if their texts differ.
    """
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    groups = near_duplicates(docs.select(key.alias("doc_id"), "text"), size, radius)
    first = groups.select(F.col("component_id").alias("_first")).distinct()
    rows = renamed(docs, "doc_id", "text").withColumn("_first", key).join(first, "_first", "left_semi")
    return rows.dropDuplicates(["_first", "text"]).drop("_first").toDF(*docs.columns)


def simhash_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document in ``documents``."""
    groups = near_duplicates(read_table(spark, tables_dir, "documents"), 3, 2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
