"""Neighbour counts on a wrapping grid and fairness of a small event log."""

import datetime
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from kestrel.operators import fairness as fa
from kestrel.operators import grid
from kestrel.sources import life, meals


def test_wrapping_line(spark):
    boards = spark.createDataFrame([(1, 5)], "board_id long, n int")
    cells = spark.createDataFrame([(1, 0, 4), (1, 0, 0), (1, 0, 1), (1, 0, 1), (1, 5, 0), (2, 0, 0)],
                                  "board_id long, r int, c int")
    checked = {(r.board_id, r.r, r.c): r.reason for r in life.check_cells(cells, boards).collect()}
    assert checked[(1, 5, 0)] == "outside the board" and checked[(1, 0, 0)] is None
    assert checked[(2, 0, 0)] == "unknown board" and len(checked) == 5
    counts = grid.grid_neighbor_count(life.clean_cells(cells, boards))
    got = {(r.r, r.c): r.neighbors for r in counts.collect()}
    assert len(got) == 15 and sum(got.values()) == 24
    assert got[(4, 0)] == 3 and got[(1, 0)] == 3 and got[(0, 0)] == 2
    assert got[(0, 1)] == 1 and got[(0, 4)] == 1
    hist = grid.neighbor_histogram(counts, boards).collect()
    assert sum(r.occupied_cells + r.empty_cells for r in hist) == 25
    dens = grid.board_density(life.check_cells(cells, boards), boards).first()
    assert (dens.occupied, dens.invalid) == (3, 1) and dens.density == pytest.approx(3 / 25)


def test_counts_match_brute_force_across_words(spark):
    rnd = random.Random(1)
    sides = [1, 2, 3, 61, 62, 63, 64, 125]
    cells = {(n, r, c) for n in sides for r, c in [(0, 0), (0, n - 1), (n - 1, n - 1)]}
    cells |= {(n, rnd.randrange(n), rnd.randrange(n)) for n in sides for _ in range(n * n // 5)}
    near = Counter((n, (r + dr) % n, (c + dc) % n) for n, r, c in cells for dr in (-1, 0, 1) for dc in (-1, 0, 1) if dr or dc)
    df = spark.createDataFrame([(n, r, c, n) for n, r, c in cells], "board_id long, r int, c int, n int")
    got = {((x.board_id, x.r, x.c), x.occupied, x.neighbors) for x in grid.grid_neighbor_count(df).collect()}
    assert got == {(cell, cell in cells, near[cell]) for cell in cells | set(near)}


def test_full_rows_are_grouped_as_words(spark):
    cells = spark.range(62 * 62).select(F.lit(1).alias("board_id"), F.expr("int(id div 62) r"), F.expr("int(id % 62) c"), F.lit(62).alias("n"))
    assert grid.row_words(cells).count() == 62


def test_fairness_of_small_log(spark):
    t = datetime.datetime(2026, 1, 1)
    rows = [(i, d, 1, t, w, t) for i, (d, w) in enumerate([(1, 10), (2, 5), (2, 15), (3, 10), (3, 10), (3, 10)])]
    rows.append(rows[-1])
    events = meals.distinct_events(spark.createDataFrame(
        rows, "event_id long, diner_id long, table_id long, started_at timestamp, wait_ms long, recorded_at timestamp"))
    diners = spark.createDataFrame([(1,), (2,), (3,)], "diner_id long")
    s = fa.fairness_summary(fa.entity_activity(events, diners)).first()
    assert (s.n, s.avg_count, s.avg_wait) == (3, 2.0, 20.0)
    assert s.min_max_ratio == pytest.approx(1 / 3) and s.jain_index == pytest.approx(0.857143, abs=1e-6)


def test_idle_diners_and_null_waits(spark):
    t = datetime.datetime(2026, 1, 1)
    events = spark.createDataFrame([(1, 1, 1, t, None, t)],
                                   "event_id long, diner_id long, table_id long, started_at timestamp, wait_ms long, recorded_at timestamp")
    diners = spark.createDataFrame([(1,), (2,)], "diner_id long")
    act = {r.diner_id: (r.event_count, r.total_wait, r.unmeasured) for r in fa.entity_activity(events, diners).collect()}
    assert act == {1: (1, 0, 1), 2: (0, 0, 0)}
    s = fa.fairness_summary(fa.entity_activity(events.limit(0), diners)).first()
    assert s.min_max_ratio is None and s.jain_index is None
