"""Round trips through the text sinks and the edge-list reader."""

import os

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from kestrel.sources import follow_log, text_io


def test_kv_round_trip_in_order(spark, tmp_path):
    df = spark.createDataFrame([(i, i * 3) for i in range(200)], "user_id long, followers long").repartition(4)
    path = str(tmp_path / "kv")
    text_io.kv_text_sink(df, path, order_by=["user_id"])
    back = text_io.kv_text_read(spark, path, "user_id bigint, followers bigint")
    assert sorted(tuple(r) for r in back.collect()) == [(i, i * 3) for i in range(200)]
    files = sorted(p for p in (tmp_path / "kv").iterdir() if p.name.startswith("part-"))
    lines = [line for f in files for line in f.read_text().splitlines()]
    assert lines == [f"{i}\t{i * 3}" for i in range(200)]


def test_unparsable_line_fails(spark, tmp_path):
    path = tmp_path / "bad"
    path.mkdir()
    (path / "part-0.txt").write_text("1\t2\nx\t3\n")
    with pytest.raises((Py4JJavaError, PySparkException)):
        text_io.kv_text_read(spark, str(path), "user_id bigint, followers bigint").collect()


def test_labelled_value(spark, tmp_path):
    path = str(tmp_path / "mean")
    text_io.labelled_value_sink(spark.createDataFrame([(1.8,)], "avg_followers double"), "avg_followers", path)
    assert text_io.labelled_value_read(spark, path, "avg_followers", "double").first()[0] == 1.8


def test_index_lines(spark, tmp_path):
    index = spark.createDataFrame(
        [("data", 3, [(1, 0.863046), (2, 0.0001)]), ("alpha", 1, [(5, -1.5)])],
        "word string, df long, postings array<struct<doc_id:long, score:double>>",
    )
    path = tmp_path / "index"
    text_io.index_text_sink(index, str(path))
    lines = [l for f in sorted(path.glob("part-*")) for l in f.read_text().splitlines()]
    assert lines == ["alpha\t[<5, -1.500000>]", "data\t[<1, 0.863046>, <2, 0.000100>]"]


def test_edge_list_scan(spark, tmp_path):
    path = tmp_path / "edges.txt"
    path.write_text("1 2\n1 3\n2 x\n")
    got = sorted(tuple(r) for r in follow_log.edge_list_scan(spark, str(path)).collect())
    assert got == [(1, 2), (1, 3), (2, None)]
    path.write_text("1 2\nbad 3\n")
    with pytest.raises((Py4JJavaError, PySparkException)):
        follow_log.edge_list_scan(spark, str(path)).collect()
    assert follow_log.edge_list_scan(spark, str(path), strict=False).count() == 1


def test_remove_own_path_stays_inside_the_checkpoint_folder(spark, tmp_path):
    from kestrel.session import fresh_path, remove_own_path

    own = fresh_path(spark, "removal-check")
    spark.range(3).write.parquet(own)
    remove_own_path(spark, own)
    assert not os.path.exists(own.replace("file:", ""))
    outside = tmp_path / "keep"
    outside.mkdir()
    with pytest.raises(ValueError):
        remove_own_path(spark, str(outside))
    assert outside.exists()
