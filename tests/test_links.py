"""Link extraction, resolution and traversal on a small made-up site."""

import datetime
import random

from kestrel.operators import links as lk
from kestrel.session import stored
from kestrel.sources import crawl

T = datetime.datetime(2026, 1, 1)

PAGES = [
    ("http://a.test", '<a href="http://b.test"><link href="https://c.test"><a href="/rel"><a href="http://gone.test">'),
    ("http://b.test", '<a href="http://a.test"><a href="http://d.test">'),
    ("https://c.test", "<a href='http://e.test'><a HREF=\"http://e.test\">"),
    ("http://d.test", ""),
    ("http://e.test", ""),
]


def pages(spark):
    rows = [(i, url, T, 200, html) for i, (url, html) in enumerate(PAGES)]
    fetches = spark.createDataFrame(rows, "fetch_id long, url string, fetched_at timestamp, status int, html string")
    return lk.page_links(fetches)


def seeds(spark, max_depth, max_pages):
    return spark.createDataFrame([(1, "http://a.test", max_depth, max_pages)],
                                 "seed_id long, seed_url string, max_depth int, max_pages int")


def test_links_and_dead_targets(spark):
    p = pages(spark)
    links = lk.extract_links(p)
    assert links.count() == 5
    pairs = lk.link_pairs(links)
    resolved = {(r.src_url, r.dst_url): r.is_live for r in lk.resolve_links(pairs, p).collect()}
    assert [k for k, v in resolved.items() if not v] == [("http://a.test", "http://gone.test")]
    dead = lk.dead_links(pairs, p).collect()
    assert [(r.dst_url, r.sources, r.links, r.last_status) for r in dead] == [("http://gone.test", 1, 1, None)]


def test_traversal_depths_and_limits(spark):
    p = pages(spark)
    pairs = lk.link_pairs(lk.extract_links(p))
    full = {r.url: (r.depth, r.seq) for r in lk.link_reach(pairs, p, seeds(spark, 5, None)).collect()}
    assert full == {"http://a.test": (0, 1), "http://b.test": (1, 2), "https://c.test": (1, 3), "http://d.test": (2, 4)}
    one = {r.url for r in lk.link_reach(pairs, p, seeds(spark, 1, None)).collect()}
    assert one == {"http://a.test", "http://b.test", "https://c.test"}
    two = {r.url for r in lk.link_reach(pairs, p, seeds(spark, 5, 2)).collect()}
    assert two == {"http://a.test", "http://b.test"}


def test_latest_fetch_wins_and_redelivery(spark):
    rows = [
        (1, "http://x.test", T, 200, "<p>old</p>"),
        (2, "http://x.test", T + datetime.timedelta(days=1), 404, None),
        (2, "http://x.test", T + datetime.timedelta(days=1), 404, None),
        (3, "http://y.test", T, 200, "<p>y</p>"),
        (4, "http://y.test", T, 200, "<p>y2</p>"),
    ]
    fetches = spark.createDataFrame(rows, "fetch_id long, url string, fetched_at timestamp, status int, html string")
    got = {r.url: (r.fetch_id, r.fetches, r.is_live, r.html) for r in crawl.latest_pages(fetches).collect()}
    assert got == {"http://x.test": (2, 2, False, None), "http://y.test": (4, 2, True, "<p>y2</p>")}


def test_overlapping_href_occurrences(spark):
    fetches = spark.createDataFrame(
        [(1, "http://s.test", T, 200, '<a href="http://a href="http://b">')],
        "fetch_id long, url string, fetched_at timestamp, status int, html string",
    )
    got = [r.dst_url for r in lk.extract_links(lk.page_links(fetches)).orderBy("link_no").collect()]
    assert got == ["http://a href=", "http://b"]


def test_pages_table_upserts_by_url(spark, tmp_path):
    from kestrel.plans import links as link_jobs

    schema = "fetch_id long, url string, fetched_at timestamp, status int, html string, content_type string"
    day = datetime.timedelta(days=1)
    first = [(1, "http://x.test", T, 200, "<p>x1</p>", None), (2, "http://y.test", T, 200, "<p>y</p>", None)]
    later = [(3, "http://x.test", T + day, 200, "<p>x2</p>", None), (4, "http://z.test", T + day, 404, None, None)]
    log = str(tmp_path / "crawl_pages.parquet")

    def current():
        rows = link_jobs.pages_latest(spark, str(tmp_path)).collect()
        return {r.url: (r.fetch_id, r.fetches, r.is_live) for r in rows}

    spark.createDataFrame(first, schema).write.parquet(log)
    assert current() == {"http://x.test": (1, 1, True), "http://y.test": (2, 1, True)}
    spark.createDataFrame(later, schema).write.mode("append").parquet(log)
    grown = current()
    assert grown == {"http://x.test": (3, 2, True), "http://y.test": (2, 1, True), "http://z.test": (4, 1, False)}
    assert current() == grown
    # an older log applied afterwards cannot roll a page back
    spark.createDataFrame(first, schema).write.mode("overwrite").parquet(log)
    assert current() == grown


def test_reach_equals_a_search_from_each_seed(spark):
    """More seeds than one mask has bits, with their own limits, on a made-up graph with dead targets and loops."""
    mixed = random.Random(6)
    links = {i: sorted({mixed.randrange(70) for _ in range(mixed.randrange(4))}) for i in range(60)}
    fetches = spark.createDataFrame(
        [(i, f"http://{i}", T, 200, "".join(f'<a href="http://{j}">' for j in found)) for i, found in links.items()],
        "fetch_id long, url string, fetched_at timestamp, status int, html string",
    )
    starts = [(i, mixed.randrange(65), mixed.choice([0, 1, 3, 50])) for i in range(150)]
    want = set()
    for seed_id, start, limit in starts:
        depths, queue = ({start: 0}, [start]) if start in links else ({}, [])
        for node in queue:
            for target in links[node]:
                if target in links and target not in depths and depths[node] < limit:
                    depths[target] = depths[node] + 1
                    queue.append(target)
        want |= {(seed_id, f"http://{node}", depth) for node, depth in depths.items()}
    table = spark.createDataFrame([(i, f"http://{s}", limit) for i, s, limit in starts], "seed_id long, seed_url string, max_depth int")
    p = stored(lk.page_links(fetches), "test_links")
    found = lk.link_depths(lk.link_pairs(lk.extract_links(p)), p, table.coalesce(1)).collect()
    assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_steps_over_urls_read_no_links(spark, odd, capsys):
    p = stored(lk.page_links(spark.read.parquet(f"{odd}/crawl_pages.parquet")), "test_links")
    lk.link_degrees(stored(lk.link_pairs(lk.extract_links(p)), "test_pairs"), p).explain()
    plan = capsys.readouterr().out
    assert "ReadSchema: struct<url:string,is_live:boolean>" in plan and "links:" not in plan and "html" not in plan
