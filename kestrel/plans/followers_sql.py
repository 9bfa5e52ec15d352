"""Reference SQL (DuckDB dialect) stating what the follower jobs return.

Tests run these over the same tables, registered as views under their names.
"""

# The counted lines of the follow log: one row per line_no whose user part
# is a 64-bit id; the follower is null unless it parses.
COUNTED_LINES = """
WITH dl AS (
  SELECT line_no, any_value(line) AS line, any_value(followed_at) AS followed_at,
         any_value(arrived_at) AS arrived_at
  FROM follow_lines GROUP BY line_no
), parts AS (
  SELECT line_no, followed_at, arrived_at,
         split_part(line, ' ', 1) AS u,
         CASE WHEN strpos(line, ' ') > 0 THEN substr(line, strpos(line, ' ') + 1) END AS f
  FROM dl
), edges AS (
  SELECT line_no, followed_at, arrived_at,
         CASE WHEN regexp_full_match(u, '[0-9]+') THEN TRY_CAST(u AS BIGINT) END AS user_id,
         CASE WHEN regexp_full_match(f, '[0-9]+') THEN TRY_CAST(f AS BIGINT) END AS follower_id
  FROM parts
), counted AS (SELECT * FROM edges WHERE user_id IS NOT NULL)
"""

FOLLOWER_COUNTS = COUNTED_LINES + """
SELECT user_id, count(*) AS followers FROM counted GROUP BY user_id
"""

MEAN_FOLLOWERS = COUNTED_LINES + """
SELECT CAST(count(*) AS DOUBLE) / NULLIF(count(DISTINCT user_id), 0) AS avg_followers FROM counted
"""

FOLLOWER_HISTOGRAM = COUNTED_LINES + """
SELECT followers, count(*) AS users
FROM (SELECT user_id, count(*) AS followers FROM counted GROUP BY user_id)
GROUP BY followers ORDER BY followers
"""

MOST_FOLLOWED_USERS = COUNTED_LINES + """
SELECT user_id, followers, CAST(rank AS INTEGER) AS rank FROM (
  SELECT user_id, followers, row_number() OVER (ORDER BY followers DESC, user_id) AS rank
  FROM (SELECT user_id, count(*) AS followers FROM counted GROUP BY user_id)
) WHERE rank <= 50
"""

FOLLOWEE_COUNTS = COUNTED_LINES + """
SELECT follower_id, count(*) AS follows, count(DISTINCT user_id) AS distinct_follows
FROM counted WHERE follower_id IS NOT NULL GROUP BY follower_id
"""

DISTINCT_FOLLOWER_COUNTS = COUNTED_LINES + """
SELECT user_id, count(DISTINCT follower_id) AS distinct_followers, count(*) AS lines
FROM counted WHERE follower_id IS NOT NULL GROUP BY user_id
"""

FOLLOW_EDGES_INGEST = COUNTED_LINES + """
SELECT line_no, user_id, follower_id, followed_at, arrived_at FROM counted
"""

DAILY_FOLLOWS_LATE = COUNTED_LINES + """
SELECT CAST(timezone('UTC', followed_at) AS DATE) AS day,
       count(*) FILTER (WHERE arrived_at <= followed_at + INTERVAL 48 HOUR) AS on_time,
       count(*) FILTER (WHERE arrived_at > followed_at + INTERVAL 48 HOUR) AS late,
       count(DISTINCT user_id) AS distinct_users
FROM counted GROUP BY 1
"""

MUTUAL_FOLLOW_PAIRS = COUNTED_LINES + """
, e AS (SELECT DISTINCT follower_id AS src, user_id AS dst FROM counted
        WHERE follower_id IS NOT NULL AND follower_id <> user_id)
SELECT a.src AS user_a, a.dst AS user_b FROM e a JOIN e b ON a.src = b.dst AND a.dst = b.src
WHERE a.src < a.dst
"""

TWO_HOP_REACH = COUNTED_LINES + """
, e AS (SELECT DISTINCT follower_id AS src, user_id AS dst FROM counted WHERE follower_id IS NOT NULL)
, t AS (SELECT user_id AS target FROM (
    SELECT user_id, row_number() OVER (ORDER BY count(*) DESC, user_id) AS rk
    FROM counted GROUP BY user_id) WHERE rk <= 50)
, d AS (SELECT t.target, e.src AS d FROM t JOIN e ON e.dst = t.target)
, x AS (SELECT DISTINCT d.target, e.src AS x FROM d JOIN e ON e.dst = d.d
        WHERE e.src <> d.target
          AND NOT EXISTS (SELECT 1 FROM d d2 WHERE d2.target = d.target AND d2.d = e.src))
SELECT t.target AS user_id,
       (SELECT count(*) FROM d WHERE d.target = t.target) AS direct,
       (SELECT count(*) FROM x WHERE x.target = t.target) AS two_hop
FROM t
"""

FOLLOWER_COUNTS_WITH_LAST_ARRIVAL = COUNTED_LINES + """
SELECT user_id, count(*) AS followers, max(arrived_at) AS last_arrived_at FROM counted GROUP BY user_id
"""
