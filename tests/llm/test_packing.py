"""Packed sequences against the tokenizers library, on made-up texts."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from kestrel.llm import packing


def check(rows, texts, path, capacity):
    library = Tokenizer.from_file(path)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in rows:
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append(row)
    assert set(pieces) == set(range(len(texts)))
    for doc_id, parts in pieces.items():
        ids = np.array([*library.encode(texts[doc_id] or "", add_special_tokens=False).ids, 2], "<u4")
        at = 0
        for part in sorted(parts, key=lambda p: p.start):
            assert part.start == at and part.length > 0 and part.doc_tokens == len(ids)
            at += part.length
            assert part.ids_crc32 == zlib.crc32(ids[part.start : at])
        assert at == len(ids)
    for parts in sequences.values():
        at = 0
        for part in sorted(parts, key=lambda p: p.offset):
            assert part.offset == at
            at += part.length
        assert at <= capacity and at & at - 1 == 0  # no sequence needs padding


@pytest.mark.parametrize("capacity", [1, 64, 4096])
def test_every_token_is_packed_once(spark, docs, texts, tokenizer_dir, capacity):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    some = docs.where("doc_id < 20") if capacity == 1 else docs
    rows = packing.packed(some, path, capacity).collect()
    check(rows, texts[:20] if capacity == 1 else texts, path, capacity)
    assert packing.packed(docs.limit(0), path).count() == 0


def test_rows_that_share_an_id_are_packed_apart(spark, tokenizer_dir):
    rows = spark.createDataFrame([(None, "a b"), (None, None), (7, "c"), (7, "c")], "doc_id long, text string")
    found = packing.packed(rows, os.path.join(tokenizer_dir, "word_bpe_49k.json")).groupBy("doc_id").sum("length").collect()
    assert {r[0]: r[1] for r in found} == {None: 4, 7: 4}


def test_windows_are_nearly_equal():
    mixed = random.Random(3)
    sizes = [mixed.randint(1, 900) for _ in range(1500)]
    loads = np.bincount(packing.near_equal(sizes, 40), sizes)
    assert len(loads) == 40 and loads.max() - loads.min() <= 5
    # Two-way differencing of a known case: 8, 7, 6, 5, 4 leaves a difference of 2.
    assert sorted(np.bincount(packing.near_equal([8, 7, 6, 5, 4], 2), [8, 7, 6, 5, 4])) == [14, 16]


def test_window_count_rises_until_texts_fit():
    # Two texts of 60 tokens do not fit one window of 100, so three windows are needed for three of them.
    pieces = [packing.Piece(i, 0, np.arange(60, dtype="<u4"), 60) for i in range(3)]
    full, rest = packing.full_windows(pieces, 100)
    assert [sum(len(p.ids) for p in w) for w in full] == [100] and sum(len(p.ids) for p in rest) == 80
