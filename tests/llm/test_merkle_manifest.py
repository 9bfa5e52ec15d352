"""The manifest against a tree built in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from kestrel.llm import merkle_manifest

FIELDS = ["doc_id", "source", "text"]


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def plain_tree(leaves):
    """The root, and for each leaf the siblings before and after it on each level."""
    nodes, paths = [([i], h) for i, h in enumerate(leaves)], [[] for _ in leaves]
    while len(nodes) > 1:
        above = []
        for k in range(0, len(nodes), 3):
            run = nodes[k : k + 3]
            for slot, (below, _) in enumerate(run):
                for i in below:
                    paths[i].append(("".join(h for _, h in run[:slot]), "".join(h for _, h in run[slot + 1 :])))
            above.append((sum((below for below, _ in run), []), digest(*[h for _, h in run])))
        nodes = above
    return nodes[0][1], paths


def plain_manifest(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {}
    for name in names:
        ordered = sorted(groups[name], key=lambda r: (r[0] is not None, r[0] or 0, plain_leaf(r)))
        trees[name] = ordered, *plain_tree([plain_leaf(r) for r in ordered])
    root, above = plain_tree([trees[name][1] for name in names])
    return [
        (row[0], plain_leaf(row), trees[name][1], root, path + above[k])
        for k, name in enumerate(names) for row, path in zip(trees[name][0], trees[name][2])
    ]


@pytest.mark.parametrize("count", [1, 3, 4, 60, 2300])
def test_manifest_equals_plain_tree(spark, count):
    # One group holds most rows and needs a second layer of blocks; another has a single row.
    rows = [(i * 7 % 5003, None if i % 11 == 5 else "b" if i == 2 else "é" if i % 9 == 4 else "a", f"text {i}" if i % 13 else None) for i in range(count)]
    if count == 60:
        rows += [(None, "a", "x"), (None, "a", None), rows[7], rows[7], (3, "", "")]
    table = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(5)
    found = merkle_manifest.manifest(table, "doc_id", "source", FIELDS).collect()
    got = [(r.doc_id, r.leaf, r.subroot, r.root, [tuple(s) for s in r.proof]) for r in found]
    assert sorted(got, key=repr) == sorted(plain_manifest(rows), key=repr)


def test_proofs_hold_only_for_unchanged_rows(spark):
    # Made-up texts; two of them are changed after the manifest was made.
    rows = [(i, "a" if i % 3 else None, f"t{i}", None if i == 4 else "changed" if i == 8 else f"t{i}", i) for i in range(30)]
    table = spark.createDataFrame(rows, "doc_id long, source string, text string, `now.text` string, _place int")
    found = merkle_manifest.manifest(table, "doc_id", "source", FIELDS, {"text": "now.text"})
    checked = found.select("doc_id", (merkle_manifest.folded(F.col("found_leaf"), F.col("proof")) == F.col("root")).alias("same"))
    assert {r.doc_id for r in checked.collect() if not r.same} == {4, 8}


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, source string, text string")
    assert merkle_manifest.manifest(empty, "doc_id", "source", FIELDS).count() == 0
