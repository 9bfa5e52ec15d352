"""Small exact cases for the follow log parser and the follower statistics."""

import datetime

import pytest
from pyspark.sql import functions as F

from kestrel.operators import followers as fo
from kestrel.operators import graph, sketches
from kestrel.sources import follow_log

T0 = datetime.datetime(2026, 1, 1, 0, 0)


def log(spark, lines):
    rows = [(i, line, "f.txt", T0, T0 + datetime.timedelta(hours=h)) for i, (line, h) in enumerate(lines)]
    return spark.createDataFrame(
        rows, "line_no long, line string, source_file string, followed_at timestamp, arrived_at timestamp"
    )


NINE = ["1 2", "1 3", "1 3", "2 1", "3 1", "3 4", "4 4", "4 5", "6"]


def test_counts_mean_histogram_top(spark):
    edges = follow_log.follow_edges(log(spark, [(l, 0) for l in NINE]))
    counts = fo.follower_counts(edges)
    assert dict(counts.collect()) == {1: 3, 2: 1, 3: 2, 4: 2, 6: 1}
    assert fo.follower_average(counts).first()[0] == pytest.approx(1.8)
    assert [tuple(r) for r in fo.follower_distribution(counts).collect()] == [(1, 2), (2, 2), (3, 1)]
    top = fo.top_followed(counts, 2).collect()
    assert [(r.user_id, r.followers, r.rank) for r in top] == [(1, 3, 1), (3, 2, 2)]


def test_bad_lines_and_null_followers(spark):
    # Made-up dirty lines covering each rule of the parser.
    lines = [
        ("10 20", 0), ("10 20", 0), ("10", 0), ("11 @5", 0), ("12  7", 0), ("13 8 ", 0),
        (" 14 1", 0), ("#15 1", 0), ("16\t1", 0), ("", 0), ("99999999999999999999 1", 0),
        ("9223372036854775807 1", 0),
    ]
    df = log(spark, lines).union(log(spark, [("10 20", 0)]).withColumn("line_no", F.lit(0).cast("long")))
    edges = {r.line_no: (r.user_id, r.follower_id) for r in follow_log.follow_edges(df).collect()}
    assert edges == {
        0: (10, 20), 1: (10, 20), 2: (10, None), 3: (11, None), 4: (12, None), 5: (13, None),
        11: (9223372036854775807, 1),
    }
    bad = {r.line_no: r.reason for r in follow_log.bad_lines(df).collect()}
    assert set(bad) == {6, 7, 8, 9, 10}
    assert bad[10] == "user id out of range"


def test_late_split_and_daily_counts(spark):
    df = log(spark, [("1 2", 1), ("1 3", 47), ("2 3", 49), ("2 4", 300)])
    day = fo.daily_follows(follow_log.follow_edges(df)).collect()
    assert [(r.on_time, r.late, r.distinct_users) for r in day] == [(2, 2, 2)]


def test_distinct_and_followee_counts(spark):
    edges = follow_log.follow_edges(log(spark, [(l, 0) for l in NINE]))
    d = {r.user_id: (r.distinct_followers, r.lines) for r in fo.distinct_follower_counts(edges).collect()}
    assert d == {1: (2, 3), 2: (1, 1), 3: (2, 2), 4: (2, 2)}
    f = {r.follower_id: (r.follows, r.distinct_follows) for r in fo.followee_counts(edges).collect()}
    assert f == {2: (1, 1), 3: (2, 1), 1: (2, 2), 4: (2, 2), 5: (1, 1)}


def test_mutual_pairs_brute_force(spark):
    pairs = [(1, 2), (2, 1), (2, 3), (3, 2), (3, 2), (4, 4), (5, 1)]
    df = spark.createDataFrame(pairs, "src long, dst long")
    got = {tuple(r) for r in graph.mutual_pairs(df).collect()}
    want = {(min(a, b), max(a, b)) for a, b in pairs if a != b and (b, a) in pairs}
    assert got == want


def test_frequent_items_bounds(spark):
    # A skewed stream: one value holds a third of all rows.
    rows = [(1,)] * 3000 + [(v % 50 + 2,) for v in range(4000)] + [(v + 100,) for v in range(2000)]
    df = spark.createDataFrame(rows, "user_id long").repartition(5)
    est, total = sketches.frequent_items(df, "user_id", 20)
    assert total == len(rows)
    exact = {}
    for (v,) in rows:
        exact[v] = exact.get(v, 0) + 1
    got = dict(est.collect())
    for v, e in got.items():
        assert exact[v] - total / 21 <= e <= exact[v]
    for v, c in exact.items():
        if c > total / 21:
            assert v in got


def test_two_hop_reach_small(spark):
    edges = spark.createDataFrame([(2, 1), (3, 1), (4, 2), (5, 3), (1, 3), (3, 2)], "src long, dst long")
    targets = spark.createDataFrame([(1,)], "target long")
    row = graph.two_hop_reach(edges, targets).first()
    assert (row.direct, row.two_hop) == (2, 2)


def test_two_hop_reach_matches_brute_force(spark):
    import random

    rnd = random.Random(11)
    # made-up follow edges (src follows dst), self-follows included
    edges = sorted({(rnd.randrange(40), rnd.randrange(40)) for _ in range(300)} | {(5, 5), (7, 7)})
    targets = [0, 5, 7, 39, 99]
    followers = {t: {a for a, b in edges if b == t} for t in targets}
    want = {}
    for t in targets:
        reach = {a for a, b in edges if b in followers[t]} - followers[t] - {t}
        want[t] = (len(followers[t]), len(reach))
    df = spark.createDataFrame(edges, "src long, dst long")
    tg = spark.createDataFrame([(t,) for t in targets], "target long")
    got = {r.target: (r.direct, r.two_hop) for r in graph.two_hop_reach(df, tg).collect()}
    assert got == want


def test_ingest_splits_every_distinct_line_once(spark, odd):
    from kestrel.plans import followers as jobs
    from kestrel.session import output_path

    edges = jobs.follow_edges_ingest(spark, odd)
    quarantine = spark.read.parquet(output_path(spark, odd, "follow_edges_quarantine"))
    lines = spark.read.parquet(f"{odd}/follow_lines.parquet")
    distinct = lines.select("line_no").distinct().count()
    assert edges.count() + quarantine.count() == distinct
    assert edges.select("line_no").distinct().count() == edges.count()
    assert quarantine.where("reason IS NULL").count() == 0
