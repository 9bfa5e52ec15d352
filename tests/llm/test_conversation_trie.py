"""The trie against a plain one built with dictionaries, on made-up conversations."""

import hashlib
import random

import numpy as np
import pytest

from kestrel.llm import conversation_trie

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, n_convs int"


def plain_trie(conversations):
    members = {}
    for conv_id, turns, *_ in conversations:
        turns = tuple((role or "", text or "") for role, text in turns or [])
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append((conv_id, len(turns) == d))
    first = {path: min(c for c, _ in found) for path, found in members.items()}
    children = {path: [] for path in members}
    for path in members:
        if path:
            children[path[:-1]].append(path)

    def below(path):
        saved = (len(members[path]) - 1) * (len(path[-1][1]) if path else 0)
        parts = [below(child) for child in children[path]]
        return sum(p[0] for p in parts) or 1, saved + sum(p[1] for p in parts)

    return sorted(
        (
            first[path], len(path), first[path[:-1]] if path else -1, len(found), len(children[path]), *below(path),
            hashlib.sha256(",".join(str(c) for c in sorted(c for c, end in found if end)).encode()).hexdigest(),
        )
        for path, found in members.items()
    )


def trie(spark, conversations, parts=3):
    rows = conversation_trie.prefix_trie(spark.createDataFrame(conversations, SCHEMA).repartition(parts)).collect()
    return sorted(tuple(-1 if v is None else v for v in row) for row in rows)


def made_up(count, seed, choices=2):
    mixed = random.Random(seed)
    return [
        (i, [(mixed.choice("ua"), "é" * mixed.randrange(choices)) for _ in range(mixed.randrange(7))], 0)
        for i in mixed.sample(range(10 * count), count)
    ]


@pytest.mark.parametrize("turns", [8, 1 << 18])
def test_trie_equals_plain_one(spark, monkeypatch, turns):
    # Small shards leave many spines, which take several rounds to merge.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7 if turns == 8 else 10_000)
    monkeypatch.setattr(conversation_trie, "SHARD_TURNS", 64 if turns == 8 else turns)
    rows = made_up(300, turns)
    common = [(9000 + i, [("u", "hello"), ("a", "hi")], 0) for i in range(200)]
    odd = [(9999, None, 0), (9998, [], 0), (9997, [(None, None)], 0), (9996, [("u", "x")] * 300, 0), (9995, [("u", "x")] * 299, 0)]
    assert trie(spark, rows + common + odd) == plain_trie(rows + common + odd)
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_small_tables(spark):
    assert trie(spark, []) == []
    assert trie(spark, [(5, None, 0)]) == plain_trie([(5, None, 0)])
    assert trie(spark, [(5, [("u", "abc")], 0)]) == plain_trie([(5, [("u", "abc")], 0)])


def test_parentheses_close():
    mixed = random.Random(4)
    for size in (1, 2, 40, 5000):
        depths = [0]
        while len(depths) < size:
            depths.append(mixed.randint(max(1, depths[-1] - 200), depths[-1] + 1) if size > 40 else mixed.randint(1, depths[-1] + 1))
        found = conversation_trie.Parentheses(np.array(depths))
        stack, want = [], {}
        for place, bit in enumerate(found.bits.tolist()):
            if bit:
                stack.append(place)
            else:
                want[stack.pop()] = place
        assert found.closes().tolist() == [want[p] for p in found.opens.tolist()]
