"""Helpers shared by the corpus operators: staged tables and Arrow text blocks."""

from __future__ import annotations

import gc
import os
import time
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.session import fresh_path

#: Bytes of text that a task works on at a time.
BLOCK_BYTES = 8 << 20

#: White space that parts words, as a Java pattern; the same six characters as ``bytes.split``.
SPACE = "[ \\t\\n\\x0B\\f\\r]"


def staged(df: DataFrame, name: str, made: list[str] | None = None) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder as Parquet and read it back.

    This cuts the lineage, so a lost executor repeats one stage at most. The new folder is added to
    ``made``, for a caller that deletes it once nothing reads it any more.
    """
    path = fresh_path(df.sparkSession, name)
    if made is not None:
        made.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def renamed(df: DataFrame, *used: str) -> DataFrame:
    """``df`` with every column but ``used`` renamed by its place, so that no name clashes with those of the work on it."""
    return df.toDF(*[c if c in used else f"column {i}" for i, c in enumerate(df.columns)])


def free_shuffles(spark) -> None:
    """Let Spark delete the shuffle files of finished stages now.

    Its cleaner waits for the driver's garbage collection, which a quiet
    driver may not run before the next stage fills the executors' disks. The first
    collection drops what Python still held in the JVM, the second the shuffles behind it.
    """
    for _ in range(2):
        gc.collect()
        spark.sparkContext._jvm.System.gc()
        time.sleep(0.2)


def text_blocks(batches: Iterator[pa.RecordBatch], limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with about ``limit`` bytes of ``text`` each; a longer text stands alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts in order, and the number of words in each text (null: none)."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words = lists.flatten()
    full = pc.greater(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)
    ends = np.concatenate([[0], np.cumsum(full, dtype=np.int64)])
    offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    return words.filter(pa.array(full)), np.diff(ends[offsets])


def in_fold(column, parts: int, fold: int):
    """Whether the CRC-32 of a key, written as text, leaves ``fold`` when divided by ``parts``."""
    return F.coalesce(F.crc32(column.cast("string")) % parts == fold, F.lit(False))


def vocabulary_file(name: str) -> str:
    """Path of a vocabulary in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
