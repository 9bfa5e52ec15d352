"""Reference SQL (DuckDB dialect) stating what the dining-log jobs return."""

EVENTS = """
WITH e AS (
  SELECT event_id, any_value(diner_id) AS diner_id, any_value(table_id) AS table_id,
         any_value(started_at) AS started_at, any_value(wait_ms) AS wait_ms,
         any_value(recorded_at) AS recorded_at
  FROM meal_events GROUP BY event_id
), act AS (
  SELECT d.diner_id, d.table_id, count(e.event_id) AS event_count,
         CAST(coalesce(sum(e.wait_ms), 0) AS BIGINT) AS total_wait,
         count(e.event_id) FILTER (WHERE e.wait_ms IS NULL) AS unmeasured
  FROM diners d LEFT JOIN e USING (diner_id) GROUP BY d.diner_id, d.table_id
)
"""

DINER_ACTIVITY = EVENTS + "SELECT diner_id, event_count, total_wait, unmeasured FROM act"

FAIRNESS = """
count(*) AS n, avg(event_count) AS avg_count, avg(total_wait) AS avg_wait,
CAST(min(event_count) AS DOUBLE) / NULLIF(max(event_count), 0) AS min_max_ratio,
power(sum(event_count), 2) / NULLIF(count(*) * sum(event_count * event_count), 0) AS jain_index
"""

FAIRNESS_SUMMARY = EVENTS + "SELECT " + FAIRNESS + " FROM act"

TABLE_FAIRNESS = EVENTS + "SELECT table_id, " + FAIRNESS + " FROM act GROUP BY table_id"

MEAL_EVENTS_CLEAN = EVENTS + """
SELECT e.*, recorded_at > started_at + to_milliseconds(coalesce(wait_ms, 0)) + INTERVAL 24 HOUR AS late
FROM e WHERE diner_id IN (SELECT diner_id FROM diners)
"""

HOURLY_MEALS_LATE = EVENTS + """
SELECT hour, count(*) FILTER (WHERE NOT is_late) AS on_time, count(*) FILTER (WHERE is_late) AS late,
       CAST(coalesce(sum(wait_ms) FILTER (WHERE NOT is_late), 0) AS BIGINT) AS on_time_wait
FROM (SELECT *, date_trunc('hour', started_at) AS hour,
             recorded_at > date_trunc('hour', started_at) + INTERVAL 25 HOUR AS is_late FROM e)
GROUP BY hour
"""

DINER_ACTIVITY_WITH_LAST_RECORD = EVENTS + """
SELECT a.diner_id, a.event_count, a.total_wait, a.unmeasured, l.last_recorded_at
FROM act a LEFT JOIN (SELECT diner_id, max(recorded_at) AS last_recorded_at FROM e GROUP BY diner_id) l
USING (diner_id)
"""
