"""Reference SQL (DuckDB dialect) stating what the link jobs return."""

PAGES = """
WITH f AS (
  SELECT fetch_id, any_value(url) AS url, any_value(fetched_at) AS fetched_at,
         any_value(status) AS status, any_value(html) AS html
  FROM crawl_pages GROUP BY fetch_id
), latest AS (
  SELECT url, arg_max({'fetch_id': fetch_id, 'fetched_at': fetched_at, 'status': status, 'html': html},
                      (fetched_at, fetch_id)) AS l, count(*) AS fetches
  FROM f GROUP BY url
), pages AS (
  SELECT url, l.fetch_id, l.fetched_at, l.status, l.html, fetches,
         (l.status = 200 AND l.html IS NOT NULL) AS is_live FROM latest
), links AS (
  SELECT url AS src_url, unnest(regexp_extract_all(html, 'href="(http[^"]*)"', 1)) AS dst_url
  FROM pages WHERE is_live
), pairs AS (
  SELECT src_url, dst_url, count(*) AS occurrences FROM links GROUP BY ALL
)
"""

PAGES_LATEST = PAGES + "SELECT url, fetch_id, fetched_at, status, html, fetches, is_live FROM pages"

EXTRACT_LINKS = PAGES + """
SELECT src_url, CAST(i - 1 AS INTEGER) AS link_no, l[i] AS dst_url FROM (
  SELECT url AS src_url, regexp_extract_all(html, 'href="(http[^"]*)"', 1) AS l FROM pages WHERE is_live
), LATERAL (SELECT unnest(generate_series(1, len(l))) AS i)
"""

RESOLVE_LINKS = PAGES + """
SELECT p.src_url, p.dst_url, p.occurrences, coalesce(g.is_live, false) AS is_live
FROM pairs p LEFT JOIN pages g ON g.url = p.dst_url
"""

DEAD_LINKS_REPORT = PAGES + """
SELECT p.dst_url, count(*) AS sources, CAST(sum(p.occurrences) AS BIGINT) AS links,
       any_value(g.status) AS last_status
FROM pairs p LEFT JOIN pages g ON g.url = p.dst_url
WHERE NOT coalesce(g.is_live, false) GROUP BY p.dst_url
"""

IN_LINK_COUNTS = PAGES + """
SELECT g.url,
  (SELECT count(*) FROM pairs p WHERE p.dst_url = g.url AND p.src_url <> g.url) AS in_sources,
  (SELECT count(*) FROM pairs p WHERE p.src_url = g.url AND p.dst_url <> g.url) AS out_targets
FROM pages g WHERE g.is_live
"""

REACH = PAGES + """
, edges AS (
  SELECT DISTINCT p.src_url AS src, p.dst_url AS dst FROM pairs p JOIN pages g ON g.url = p.dst_url AND g.is_live
), reach AS (
  SELECT * FROM (
    WITH RECURSIVE r(seed_id, url, depth, max_depth) USING KEY (seed_id, url) AS (
      SELECT s.seed_id, s.seed_url, 0, s.max_depth FROM crawl_seeds s JOIN pages g ON g.url = s.seed_url AND g.is_live
      UNION
      SELECT r.seed_id, e.dst, min(r.depth + 1), any_value(r.max_depth)
      FROM r JOIN edges e ON e.src = r.url
      LEFT JOIN recurring.r AS old ON old.seed_id = r.seed_id AND old.url = e.dst
      WHERE r.depth < r.max_depth AND (old.url IS NULL OR old.depth > r.depth + 1)
      GROUP BY r.seed_id, e.dst
    ) SELECT * FROM r)
)
"""

LINK_REACH = REACH + """
SELECT seed_id, url, CAST(depth AS INTEGER) AS depth, CAST(seq AS INTEGER) AS seq FROM (
  SELECT r.*, row_number() OVER (PARTITION BY r.seed_id ORDER BY depth, url) AS seq, s.max_pages
  FROM reach r JOIN crawl_seeds s USING (seed_id))
WHERE max_pages IS NULL OR seq <= max_pages
"""

LINK_REACH_LEVELS = REACH + """
SELECT seed_id, CAST(depth AS INTEGER) AS depth, count(*) AS pages FROM reach GROUP BY ALL
"""
