"""Token ids on disk as wavelet matrices.

A shard holds the ids of consecutive documents as one bit plane for each bit of an id. Counts of set
bits beside the planes give the token at a place, the count of a token before it and the
place of each occurrence without unpacking the rest.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kestrel.llm.common import split_words, text_blocks, vocabulary_file
from kestrel.session import fresh_path, read_table

#: Bits that one stored count covers.
STEP = 512

#: Tokens after which a shard ends with the document it is in.
SHARD_TOKENS = 1 << 22

#: Words whose ids a task remembers.
REMEMBERED = 1 << 20

#: What parts the words of a line that is encoded at once, and how many words it has.
PART, LINE_WORDS = "\x01", 128

SHARD = (
    "shard bigint, doc_ids array<bigint>, ends array<bigint>, length bigint, "
    "planes array<struct<zeros:bigint,bits:binary,ranks:binary>>"
)


class WaveletMatrix:
    """A sequence of ids as bit planes, highest bit first; each plane puts the ids with a 0 before those with a 1."""

    def __init__(self, length: int, planes: list[tuple[int, np.ndarray, np.ndarray]]):
        self.length, self.planes = length, planes

    @classmethod
    def build(cls, ids: np.ndarray, depth: int) -> WaveletMatrix:
        planes = []
        for k in range(depth - 1, -1, -1):
            bits = (ids >> ids.dtype.type(k)) & ids.dtype.type(1) != 0
            packed = np.packbits(bits, bitorder="little")
            packed = np.append(packed, np.zeros(-len(packed) % (STEP // 8) + STEP // 8, np.uint8))
            ones = np.bitwise_count(packed.view(np.uint64)).reshape(-1, STEP // 64).sum(axis=1)
            ranks = np.concatenate([[0], np.cumsum(ones)[:-1]]).astype(np.uint32)
            ids = np.concatenate([ids[np.flatnonzero(~bits)], ids[np.flatnonzero(bits)]])
            planes.append((len(bits) - int(np.count_nonzero(bits)), packed, ranks))
        return cls(len(ids), planes)

    @staticmethod
    def ones_before(plane: tuple[int, np.ndarray, np.ndarray], at: int) -> int:
        _, packed, ranks = plane
        start = at // STEP * (STEP // 8)
        whole = int(np.bitwise_count(packed[start : at // 8]).sum())
        return int(ranks[at // STEP]) + whole + (int(packed[at // 8]) & (1 << at % 8) - 1).bit_count()

    def __getitem__(self, at: int) -> int:
        """The token at a place."""
        token = 0
        for plane in self.planes:
            bit = int(plane[1][at // 8]) >> at % 8 & 1
            ones = self.ones_before(plane, at)
            token, at = token << 1 | bit, plane[0] + ones if bit else at - ones
        return token

    def span(self, token: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` before ``end`` stand after the last plane."""
        start = 0
        for k, plane in enumerate(self.planes):
            a, b = self.ones_before(plane, start), self.ones_before(plane, end)
            start, end = (plane[0] + a, plane[0] + b) if token >> len(self.planes) - 1 - k & 1 else (start - a, end - b)
        return start, end

    def count(self, token: int, end: int | None = None) -> int:
        """How often ``token`` stands before ``end``."""
        start, stop = self.span(token, self.length if end is None else end)
        return stop - start

    def find(self, token: int, number: int) -> int:
        """The place of occurrence ``number`` of ``token``, from 0 on."""
        start, stop = self.span(token, self.length)
        if not 0 <= number < stop - start:
            raise IndexError(number)
        at = start + number
        for k, plane in enumerate(reversed(self.planes)):
            bit = token >> k & 1
            rank = at - plane[0] if bit else at
            low, high = 0, self.length - 1
            while low < high:  # the place with ``rank`` equal bits before it
                mid = (low + high) // 2
                ones = self.ones_before(plane, mid + 1)
                if (ones if bit else mid + 1 - ones) > rank:
                    high = mid
                else:
                    low = mid + 1
            at = low
        return at

    def tokens(self) -> np.ndarray:
        """All ids in order, from the last plane back to the first."""
        out = np.zeros(self.length, np.uint32)
        for k, (zeros, packed, _) in enumerate(reversed(self.planes)):
            bits = np.unpackbits(packed, count=self.length, bitorder="little").view(bool)
            low, out = out, np.empty_like(out)
            out[np.flatnonzero(~bits)] = low[:zeros]
            out[np.flatnonzero(bits)] = low[zeros:] | np.uint32(1 << k)
        return out


@lru_cache(maxsize=1)
def tokenizer_for(spec: str) -> tuple[Tokenizer, dict[str, bytes]]:
    """A vocabulary's tokenizer and the ids of words met so far, kept by each Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(spec)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer, {}


def word_ids(tokenizer: Tokenizer, words: list[str]) -> Iterator[bytes]:
    """Ids of each word, four bytes each.

    Words are encoded in lines, parted by a control character with an id of its own: a call for each word costs
    more. Words with that character, or all if it has no such id, are encoded alone.
    """
    mark = tokenizer.encode(PART, add_special_tokens=False).ids
    for k in range(0, len(words), LINE_WORDS):
        line = words[k : k + LINE_WORDS]
        text = f" {PART} ".join(line)
        if len(mark) == 1 and text.count(PART) == len(line) - 1:
            ids = np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
            cuts = [-1, *np.flatnonzero(ids == mark[0]).tolist(), len(ids)]
            if len(cuts) == len(line) + 1:
                data = ids.tobytes()
                yield from (data[4 * a + 4 : 4 * b] for a, b in pairwise(cuts))
                continue
        yield from (np.array(e.ids, np.uint32).tobytes() for e in tokenizer.encode_batch_fast(line, add_special_tokens=False))


def stem_and_tail(word: str) -> tuple[str, str]:
    """A word of letters and the punctuation after it; any other word stays whole."""
    stem = word.rstrip(punctuation)
    if not stem.isalpha():
        return word, ""
    # Other letters may change their accents with their case.
    return stem.lower() if stem.isascii() else stem, word[len(stem) :]


def token_ids(texts: pa.Array, spec: str, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts, each followed by ``end_id``, and the number of ids of each text.

    The vocabulary has to ignore case, drop white space and part letters from punctuation, so that words and the
    punctuation after them are encoded alone: each distinct one once.
    """
    tokenizer, known = tokenizer_for(spec)
    words, counts = split_words(texts)
    coded = words.dictionary_encode()
    distinct = list(map(stem_and_tail, coded.dictionary.to_pylist()))
    used = {part for pair in distinct for part in pair}
    new = [part for part in used if part not in known]
    if len(known) + len(new) > REMEMBERED:
        held = {part: known[part] for part in used if part in known}  # those in use, among them the frequent ones
        known.clear()
        known.update(held)
    known.update(zip(new, word_ids(tokenizer, new)))
    ids = [known[stem] + known[tail] if tail else known[stem] for stem, tail in distinct]
    ids.append(np.uint32(end_id).tobytes())
    sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
    flat = np.frombuffer(b"".join(ids), np.uint32)
    order = np.insert(coded.indices.to_numpy().astype(np.int64), np.cumsum(counts), len(distinct))
    lengths = sizes[order]
    ends = np.cumsum(lengths)
    places = np.arange(ends[-1] if len(ends) else 0) + np.repeat((np.cumsum(sizes) - sizes)[order] - (ends - lengths), lengths)
    last = np.cumsum(counts + 1) - 1
    return flat[places], np.diff(ends[last], prepend=0)


def write_tokens(docs: DataFrame, vocabulary: str, path: str, end_id: int = 1) -> None:
    """Encode the texts and write them to ``path`` in ascending ``doc_id`` order, as rows of ``SHARD``.

    ``vocabulary`` is the path of a JSON file for the tokenizers library on the driver. Null texts count as empty and
    hold ``end_id`` alone. Rows without an id come first; those that share one stand side by side.
    """
    with open(vocabulary, encoding="utf-8") as file:
        text = file.read()
    depth = max(Tokenizer.from_str(text).get_vocab_size() - 1, end_id, 1).bit_length()
    spec = docs.sparkSession.sparkContext.broadcast(text)
    kind = np.uint16 if depth <= 16 else np.uint32
    plane_type = pa.struct([("zeros", pa.int64()), ("bits", pa.binary()), ("ranks", pa.binary())])

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        doc_ids, parts, sizes, held = [], [], [], 0

        def shard() -> pa.RecordBatch:
            matrix = WaveletMatrix.build(np.concatenate(parts), depth)
            planes = [{"zeros": z, "bits": bits.tobytes(), "ranks": ranks.tobytes()} for z, bits, ranks in matrix.planes]
            return pa.RecordBatch.from_arrays([
                pa.array([number], pa.int64()), pa.array([doc_ids], pa.list_(pa.int64())),
                pa.array([np.cumsum(np.concatenate(sizes)).tolist()], pa.list_(pa.int64())),
                pa.array([matrix.length], pa.int64()), pa.array([planes], pa.list_(plane_type)),
            ], ["shard", "doc_ids", "ends", "length", "planes"])

        for block in text_blocks(batches):
            ids, lengths = token_ids(block.column("text"), spec.value, end_id)
            doc_ids += block.column("doc_id").to_pylist()
            parts.append(ids.astype(kind))
            sizes.append(lengths)
            held += len(ids)
            if held >= SHARD_TOKENS:
                yield shard()
                number += 1
                doc_ids, parts, sizes, held = [], [], [], 0
        if doc_ids:
            yield shard()

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id")
    ordered.sortWithinPartitions("doc_id").mapInArrow(shards, SHARD).write.option("compression", "zstd").parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of each document in the files that ``write_tokens`` left."""
    shards = spark.read.schema(SHARD).parquet(path)

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = {name: batch.column(name)[k] for name in batch.schema.names}
                planes = [(p["zeros"].as_py(), np.frombuffer(p["bits"].as_buffer(), np.uint8), None) for p in row["planes"]]
                tokens = WaveletMatrix(row["length"].as_py(), planes).tokens().astype("<u4")
                ends = np.array(row["ends"].as_py(), np.int64)
                starts = np.concatenate([[0], ends[:-1]])
                sums = [zlib.crc32(tokens[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["shard"].as_py()] * len(ends), pa.int64()), row["doc_ids"].values, pa.array(starts),
                    pa.array(ends - starts), pa.array(sums, pa.int64()),
                ], ["shard", "doc_id", "start", "n_tokens", "ids_crc32"])

    documents = shards.mapInArrow(unpacked, "shard bigint, doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
    # One row for each shard, of some million tokens, meets here.
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    before = shards.select("shard", F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("before"))
    return documents.join(before, "shard").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def stored_tokens(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Every document of ``documents`` as read back from its token files.

    ``vocabulary`` defaults to ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    path = fresh_path(spark, "tokens")
    write_tokens(read_table(spark, tables_dir, "documents"), vocabulary or vocabulary_file("word_bpe_49k.json"), path)
    return read_documents(spark, path)
