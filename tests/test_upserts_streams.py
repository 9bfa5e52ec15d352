"""Daily merges and streaming jobs: re-application, restart and equality with batch."""

import datetime
import glob
import uuid

from pyspark.sql import functions as F

from kestrel.operators import followers as fo
from kestrel.plans import upserts
from kestrel.session import work_path
from kestrel.sources import follow_log
from kestrel.streaming import changelog, jobs

T0 = datetime.datetime(2026, 1, 1)


def follow_rows(spark):
    rows, n = [], 0
    for day in range(4):
        for j in range(30):
            line = f"{j % 7} {100 + (j * day) % 11}" if j % 9 else "bad line"
            at = T0 + datetime.timedelta(days=day, minutes=j)
            rows.append((n, line, "f", at, at))
            if j % 10 == 0:
                rows.append((n, line, "f", at, at))  # a re-delivered copy
            n += 1
    return spark.createDataFrame(rows, "line_no long, line string, source_file string, followed_at timestamp, arrived_at timestamp")


def test_follower_upsert_equals_batch_and_reapply_is_noop(spark, tmp_path):
    lines = follow_rows(spark)
    tables = tmp_path / "t"
    lines.write.parquet(str(tables / "follow_lines.parquet"))
    root = work_path(spark, "test-upsert", uuid.uuid4().hex)
    got = upserts.follower_counts_upsert(spark, str(tables), root)
    want = fo.follower_counts(follow_log.follow_edges(lines))
    assert sorted((r.user_id, r.followers) for r in got.collect()) == sorted(tuple(r) for r in want.collect())
    applied = spark.read.parquet(f"{root}/applied")
    assert sorted(str(r.day) for r in applied.collect()) == ["2026-01-01", "2026-01-02", "2026-01-03", "2026-01-04"]
    files = bucket_files(root)
    again = upserts.follower_counts_upsert(spark, str(tables), root)
    assert bucket_files(root) == files
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in got.collect())


def bucket_files(root):
    found = glob.glob(f"{root.replace('file:', '')}/tables/*/bucket=*/*.parquet")
    return {(path.split("/")[-3], path.split("/")[-2]): path for path in found}


def test_a_day_rewrites_only_its_buckets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(upserts, "BUCKET_ROWS", 20)
    lines = follow_rows(spark)
    root = work_path(spark, "test-upsert", uuid.uuid4().hex)
    later = T0 + datetime.timedelta(days=9)
    one = spark.createDataFrame([(900, "3 5", "f", later, later)], lines.schema)
    changed = lines.withColumn("line", F.when(F.col("line_no") == 3, "77 1").otherwise(F.col("line")))
    files = []
    for name, df in (("a", lines), ("b", lines.union(one)), ("c", changed.union(one))):
        df.write.parquet(str(tmp_path / name / "follow_lines.parquet"))
        got = upserts.follower_counts_upsert(spark, str(tmp_path / name), root)
        want = fo.follower_counts(follow_log.follow_edges(df))
        assert sorted((r.user_id, r.followers) for r in got.collect()) == sorted(tuple(r) for r in want.collect())
        files.append(bucket_files(root))
    assert len(files[0]) > 1 and sum(files[0][bucket] != files[1][bucket] for bucket in files[0]) == 1
    assert len({table for table, _ in files[2]}) == 2  # a changed line, though the number of lines is the same


def test_a_day_is_added_once(spark):
    day = datetime.date(2026, 1, 2)
    rows = spark.createDataFrame([(0, 7, 2, T0), (0, 8, 1, T0)], "bucket int, user_id long, followers long, last_arrived_at timestamp")
    none = spark.createDataFrame([], "user_id long, followers long, last_arrived_at timestamp, through date, bucket int")
    once = upserts.merge_day(none, rows, "user_id", "last_arrived_at", day)
    twice = upserts.merge_day(once, rows, "user_id", "last_arrived_at", day)
    next_day = upserts.merge_day(twice, rows.where("user_id = 8"), "user_id", "last_arrived_at", day + datetime.timedelta(days=1))
    for table, want in ((once, {7: 2, 8: 1}), (twice, {7: 2, 8: 1}), (next_day, {7: 2, 8: 2})):
        assert {r.user_id: r.followers for r in table.collect()} == want


def test_upserts_of_empty_tables(spark, odd, tmp_path):
    for name in ("follow_lines", "meal_events", "diners"):
        spark.read.parquet(f"{odd}/{name}.parquet").limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert upserts.follower_counts_upsert(spark, str(tmp_path)).count() == 0
    assert upserts.diner_activity_upsert(spark, str(tmp_path)).count() == 0


def test_follower_stream_restart(spark, tmp_path):
    lines = follow_rows(spark)
    landing, table, ckpt = (str(tmp_path / x) for x in ("landing", "table", "ckpt"))
    days = [T0 + datetime.timedelta(days=d) for d in range(5)]
    for d in range(2):
        lines.where((F.col("arrived_at") >= days[d]) & (F.col("arrived_at") < days[d + 1])).coalesce(1).write.mode("append").parquet(landing)
    jobs.follower_counts_stream(spark, landing, lines.schema, table, ckpt)
    first = jobs.follower_counts_table(spark, table).count()
    for d in range(2, 4):
        lines.where((F.col("arrived_at") >= days[d]) & (F.col("arrived_at") < days[d + 1])).coalesce(1).write.mode("append").parquet(landing)
    # a re-delivered file of an already consumed day adds nothing
    lines.where(F.col("arrived_at") < days[1]).coalesce(1).write.mode("append").parquet(landing)
    jobs.follower_counts_stream(spark, landing, lines.schema, table, ckpt)
    got = sorted(tuple(r) for r in jobs.follower_counts_table(spark, table).collect())
    want = sorted(tuple(r) for r in fo.follower_counts(follow_log.follow_edges(lines)).collect())
    assert first > 0 and got == want
    assert len(glob.glob(f"{table}/parts/*/batch_id=*")) >= 2


def test_upsert_tables_are_kept_per_source_folder(spark, tmp_path):
    lines = follow_rows(spark)
    fewer = lines.where(F.col("line_no") % 3 != 0)
    for name, df in (("a", lines), ("b", fewer)):
        df.write.parquet(str(tmp_path / name / "follow_lines.parquet"))
    for name, df in (("a", lines), ("b", fewer)):
        got = upserts.follower_counts_upsert(spark, str(tmp_path / name))
        want = fo.follower_counts(follow_log.follow_edges(df))
        assert sorted((r.user_id, r.followers) for r in got.collect()) == sorted(tuple(r) for r in want.collect())


def test_follower_stream_keeps_late_rows_in_any_file_order(spark, tmp_path):
    lines = follow_rows(spark)
    landing, table, ckpt = (str(tmp_path / x) for x in ("landing", "table", "ckpt"))
    for d in (3, 0, 2, 1):
        day = (F.col("arrived_at") >= T0 + datetime.timedelta(days=d)) & (F.col("arrived_at") < T0 + datetime.timedelta(days=d + 1))
        lines.where(day).coalesce(1).write.mode("append").parquet(landing)
    jobs.follower_counts_stream(spark, landing, lines.schema, table, ckpt, files_per_batch=1)
    got = sorted(tuple(r) for r in jobs.follower_counts_table(spark, table).collect())
    assert got == sorted(tuple(r) for r in fo.follower_counts(follow_log.follow_edges(lines)).collect())


def test_follower_upsert_counts_lines_added_to_an_applied_day(spark, tmp_path):
    lines = follow_rows(spark)
    root = work_path(spark, "test-upsert", uuid.uuid4().hex)
    for name, df in (("few", lines.where(F.col("line_no") % 4 != 1)), ("all", lines)):
        df.write.parquet(str(tmp_path / name / "follow_lines.parquet"))
        got = upserts.follower_counts_upsert(spark, str(tmp_path / name), root)
        want = fo.follower_counts(follow_log.follow_edges(df))
        assert sorted((r.user_id, r.followers) for r in got.collect()) == sorted(tuple(r) for r in want.collect())


def deliveries(df, order, landing, parts=5):
    """Land ``df`` in files of mixed order, each with copies of rows that an earlier file had."""
    place = F.pmod(F.xxhash64(order), F.lit(parts))
    for k in (3, 0, 4, 1, 2):
        df.where((place == k) | (place == 3)).coalesce(1).write.mode("append").parquet(landing)


def test_streams_fold_their_batches_and_count_late_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(changelog, "FOLD_EVERY", 2)
    rows = [(i, i % 4, None if i % 5 == 0 else i, T0 + datetime.timedelta(days=i % 9)) for i in range(60)]
    events = spark.createDataFrame(rows, "event_id long, diner_id long, wait_ms long, recorded_at timestamp")
    landing, table, ckpt = (str(tmp_path / x) for x in ("landing", "table", "ckpt"))
    deliveries(events, "event_id", landing)
    jobs.diner_activity_stream(spark, landing, events.schema, table, ckpt, files_per_batch=1)
    got = {r.diner_id: tuple(r)[1:] for r in jobs.diner_activity_table(spark, table, spark.range(5).toDF("diner_id")).collect()}
    for diner in range(5):
        waits = [w for _, d, w, _ in rows if d == diner]
        assert got[diner] == (len(waits), sum(w or 0 for w in waits), waits.count(None))
    assert len(glob.glob(f"{table}/parts/fold=*")) == 3


def test_page_stream_keeps_the_latest_fetch(spark, tmp_path):
    rows = [(i, f"u{i % 6}", T0 + datetime.timedelta(hours=(i * 7) % 50), 200 if i % 3 else 404, f"<p>{i}</p>" if i % 4 else None) for i in range(40)]
    fetches = spark.createDataFrame(rows, "fetch_id long, url string, fetched_at timestamp, status int, html string")
    landing, table, ckpt = (str(tmp_path / x) for x in ("landing", "table", "ckpt"))
    deliveries(fetches, "fetch_id", landing)
    jobs.pages_latest_stream(spark, landing, fetches.schema, table, ckpt, files_per_batch=2)
    want = []
    for url in {r[1] for r in rows}:
        mine = [r for r in rows if r[1] == url]
        i, _, at, status, html = max(mine, key=lambda r: (r[2], r[0]))
        want.append((url, i, at, status, html, len(mine), status == 200 and html is not None))
    assert sorted(tuple(r) for r in jobs.pages_table(spark, table).collect()) == sorted(want)


def test_a_replayed_batch_counts_once(spark, tmp_path):
    log = changelog.ChangeLog(spark, str(tmp_path / "t"), lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n")))
    rows = spark.createDataFrame([(1, 5, 1, T0), (2, 5, 1, T0), (3, 6, 1, None)], "id long, k long, n long, at timestamp")
    for batch_id, batch in ((0, rows.where("id < 3")), (1, rows), (1, rows)):
        log.add(log.unseen(batch, batch_id, "id", "at").select("k", "n"), batch_id)
    assert {r.k: r.n for r in log.current().collect()} == {5: 2, 6: 1}
