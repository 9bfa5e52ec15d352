"""PageRank and connected components against brute-force versions."""

import random

import numpy as np
from pyspark.sql import DataFrameWriter

from kestrel.operators import graph


def numpy_pagerank(edges, nodes, d=0.85):
    ix = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    for a, _ in edges:
        out[ix[a]] += 1
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        c = np.zeros(n)
        for a, b in edges:
            c[ix[b]] += r[ix[a]] / out[ix[a]]
        r2 = (1 - d) / n + d * (c + r[out == 0].sum() / n)
        if np.abs(r2 - r).sum() < 1e-14:
            return r2
        r = r2
    return r


def test_pagerank_matches_power_iteration(spark):
    rnd = random.Random(7)
    edges = sorted({(rnd.randrange(30), rnd.randrange(30)) for _ in range(80)})
    edges = [(a, b) for a, b in edges if a != b]
    nodes = list(range(32))  # nodes 30 and 31 have no edges at all
    df = spark.createDataFrame(edges, "src long, dst long")
    nd = spark.createDataFrame([(v,) for v in nodes], "node long")
    got = dict(graph.pagerank(df, nd).collect())
    want = numpy_pagerank(edges, nodes)
    for i, v in enumerate(nodes):
        assert abs(got[v] - want[i]) < 1e-9
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_components_match_union_find(spark):
    rnd = random.Random(3)
    edges = [(rnd.randrange(60), rnd.randrange(60)) for _ in range(45)] + [(100, 100), (7, 7)]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r.node: (r.component_id, r.component_size) for r in graph.connected_components(df).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {x for e in edges for x in e}
    groups = {}
    for v in nodes:
        groups.setdefault(find(v), []).append(v)
    want = {v: (min(g), len(g)) for g in groups.values() for v in g}
    assert got == want


def test_components_long_path(spark):
    edges = [(i, i + 1) for i in range(200)]
    df = spark.createDataFrame(edges, "src long, dst long")
    rows = graph.connected_components(df).collect()
    assert {(r.component_id, r.component_size) for r in rows} == {(0, 201)}


def test_pagerank_steps_broadcast_no_table(spark, monkeypatch):
    plans, write = [], DataFrameWriter.parquet

    def recorded(self, path, *args, **kwargs):
        plans.append(self._df._jdf.queryExecution().executedPlan().toString())
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", recorded)
    graph.pagerank(spark.createDataFrame([(1, 2), (2, 3), (3, 1), (3, 2)], "src long, dst long"), tol=1e-2)
    assert len(plans) > 2 and not any("Broadcast" in plan for plan in plans)


def test_pagerank_works_out_its_edges_once(spark):
    rows = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            rows.add(batch.num_rows)
            yield batch

    edges = spark.createDataFrame([(i, (i * 7 + 1) % 50) for i in range(60)], "src long, dst long").mapInArrow(counted, "src long, dst long")
    assert graph.pagerank(edges).count() == 60
    assert rows.value == 60
