"""Packs token ids into training sequences of near-equal length.

Each task packs the texts it reads, about a million tokens at a time, so nothing is shuffled. Karmarkar-Karp
multiway differencing deals whole texts to windows: it keeps merging the two partial partitions with the largest
imbalance, the fullest windows of one with the emptiest of the other. If a window exceeds the capacity, there is
one more window and the texts are dealt again. Texts may be cut, so the emptiest windows are then cut up to fill the
others to the brim. What is left when a task ends goes to sequences whose lengths are powers of two: these need no padding.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.common import text_blocks, vocabulary_file
from kestrel.llm.token_store import token_ids
from kestrel.session import read_table

#: Tokens that are dealt to windows at a time.
DEALT_TOKENS = 1 << 20

PIECE = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"
)


class Piece(NamedTuple):
    """Consecutive tokens of one document."""

    doc_id: int | None
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:length]), self._replace(start=self.start + length, ids=self.ids[length:])


def near_equal(sizes: list[int], windows: int) -> np.ndarray:
    """The window of each item, such that the windows' sums differ little.

    A partial partition lists the sums of its used windows, largest first, less the smallest once all are used. Ties
    go to the earlier item, so equal input gives equal windows.
    """
    joined: list[tuple[int, int]] = []
    heap = [(-size, i, np.array([size]), np.array([i])) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, order, high, left = heapq.heappop(heap)
        _, _, low, right = heapq.heappop(heap)
        low, right = low[::-1], right[::-1]
        shared = max(0, len(high) + len(low) - windows)
        alone = len(high) - shared
        bundles = np.arange(shared) + len(sizes) + len(joined)
        joined += zip(left[alone:].tolist(), right[:shared].tolist())
        sums = np.concatenate([high[:alone], high[alone:] + low[:shared], low[shared:]])
        bundles = np.concatenate([left[:alone], bundles, right[shared:]])
        rank = np.argsort(-sums, kind="stable")
        sums, bundles = sums[rank], bundles[rank]
        if len(sums) == windows:
            sums = sums - sums[-1]
        heapq.heappush(heap, (-int(sums[0]), order, sums, bundles))
    window = np.zeros(len(sizes) + len(joined), np.int64)
    if heap:
        window[heap[0][3]] = np.arange(len(heap[0][3]))
    for k in range(len(joined) - 1, -1, -1):
        window[list(joined[k])] = window[len(sizes) + k]
    return window[: len(sizes)]


def take(pieces: list[Piece], length: int) -> list[Piece]:
    """Remove ``length`` tokens from the end of the list; the last piece taken is cut where they end."""
    taken = []
    while length:
        piece = pieces.pop()
        if len(piece.ids) > length:
            piece, rest = piece.cut(length)
            pieces.append(rest)
        taken.append(piece)
        length -= len(piece.ids)
    return taken


def full_windows(pieces: list[Piece], capacity: int) -> tuple[list[list[Piece]], list[Piece]]:
    """Windows of exactly ``capacity`` tokens, and the pieces of the tokens that are left, fewer than a window."""
    full, items = [], []
    for piece in pieces:
        while len(piece.ids) >= capacity:
            head, piece = piece.cut(capacity)
            full.append([head])
        if len(piece.ids):
            items.append(piece)
    sizes = np.array([len(p.ids) for p in items], np.int64)
    count = -(-int(sizes.sum()) // capacity)
    while True:
        window = near_equal(sizes.tolist(), count)
        loads = np.bincount(window, sizes, count).astype(np.int64)
        excess = int(np.maximum(loads - capacity, 0).sum())
        if not excess:
            break
        count += -(-excess // capacity)
    dealt: list[list[Piece]] = [[] for _ in range(count)]
    for piece, place in zip(items, window.tolist()):
        dealt[place].append(piece)
    order = np.argsort(-loads, kind="stable").tolist()
    kept = int(sizes.sum()) // capacity
    loose = [piece for place in order[kept:] for piece in dealt[place]]
    for place in order[:kept]:
        full.append(dealt[place] + take(loose, capacity - int(loads[place])))
    return full, loose


def unpadded_windows(pieces: list[Piece]) -> Iterator[list[Piece]]:
    """The pieces as windows whose lengths are different powers of two, longest first."""
    total = sum(len(p.ids) for p in pieces)
    for k in range(total.bit_length() - 1, -1, -1):
        if total >> k & 1:
            yield take(pieces, 1 << k)


def packed(docs: DataFrame, vocabulary: str, capacity: int = 4096, end_id: int = 2) -> DataFrame:
    """Pack the tokens of all texts into sequences of ``capacity`` tokens or, without padding, a power of two.

    ``vocabulary`` is the path of a JSON file for the tokenizers library on the driver; each text ends with ``end_id``.
    One row per piece: its document, its place there, and its sequence with its place in that. A null or empty
    text is ``end_id`` alone. Rows that share an id, or have none, are packed as documents of their own. An empty table
    gives no rows. Sequences depend on how Spark splits the table, but a repeated task makes the same ones.
    """
    if capacity < 1 or capacity & capacity - 1:
        raise ValueError("capacity has to be a power of two")
    with open(vocabulary, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = TaskContext.get().partitionId() << 32

        def rows(windows: list[list[Piece]]) -> pa.RecordBatch:
            nonlocal made
            out = []
            for window in windows:
                at = 0
                for doc_id, start, ids, doc_tokens in window:
                    out.append((doc_id, start, len(ids), zlib.crc32(ids), doc_tokens, made, at))
                    at += len(ids)
                made += 1
            names = [field.split()[0] for field in PIECE.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*out)] or [pa.array([], pa.int64())] * 7, names)

        waiting: list[Piece] = []
        held = 0
        for block in text_blocks(batches):
            ids, lengths = token_ids(block.column("text"), spec.value, end_id)
            ends = np.cumsum(lengths)
            parts = np.split(ids.astype("<u4"), ends[:-1])
            waiting += [Piece(d, 0, part, len(part)) for d, part in zip(block.column("doc_id").to_pylist(), parts)]
            held += len(ids)
            if held >= DEALT_TOKENS:
                windows, waiting = full_windows(waiting, capacity)
                held = sum(len(p.ids) for p in waiting)
                yield rows(windows)
        windows, waiting = full_windows(waiting, capacity)
        yield rows([*windows, *unpadded_windows(waiting)])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(pack, PIECE)


def packed_documents(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """All of ``documents`` in sequences of at most 4096 tokens.

    ``vocabulary`` defaults to ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    return packed(read_table(spark, tables_dir, "documents"), vocabulary or vocabulary_file("word_bpe_49k.json"))
