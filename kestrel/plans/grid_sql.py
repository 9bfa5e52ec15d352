"""Reference SQL (DuckDB dialect) stating what the grid jobs return."""

CELLS = """
WITH d AS (SELECT DISTINCT board_id, r, c FROM life_cells),
chk AS (
  SELECT d.*, b.n,
         CASE WHEN b.n IS NULL THEN 'unknown board'
              WHEN d.r < 0 OR d.r >= b.n OR d.c < 0 OR d.c >= b.n THEN 'outside the board' END AS reason
  FROM d LEFT JOIN life_boards b USING (board_id)
), ok AS (SELECT board_id, r, c, n FROM chk WHERE reason IS NULL),
offs AS (SELECT dr, dc FROM range(-1, 2) t1(dr), range(-1, 2) t2(dc)),
spread AS (
  SELECT board_id, ((r + dr) % n + n) % n AS r, ((c + dc) % n + n) % n AS c, (dr = 0 AND dc = 0) AS self
  FROM ok, offs
), counts AS (
  SELECT board_id, CAST(r AS INTEGER) AS r, CAST(c AS INTEGER) AS c, bool_or(self) AS occupied,
         CAST(count(*) FILTER (WHERE NOT self) AS INTEGER) AS neighbors
  FROM spread GROUP BY ALL
)
"""

CELLS_CLEAN = CELLS + "SELECT board_id, r, c FROM ok"

GRID_NEIGHBOR_COUNT = CELLS + "SELECT * FROM counts"

NEIGHBOR_HISTOGRAM = CELLS + """
, ks AS (SELECT b.board_id, b.n, CAST(k AS INTEGER) AS k FROM life_boards b, range(0, 9) t(k))
SELECT ks.board_id, ks.k,
  (SELECT count(*) FROM counts x WHERE x.board_id = ks.board_id AND x.neighbors = ks.k AND x.occupied) AS occupied_cells,
  CASE WHEN ks.k = 0 THEN CAST(ks.n AS BIGINT) * ks.n
            - (SELECT count(*) FROM counts x WHERE x.board_id = ks.board_id AND (x.occupied OR x.neighbors > 0))
       ELSE (SELECT count(*) FROM counts x WHERE x.board_id = ks.board_id AND x.neighbors = ks.k AND NOT x.occupied)
  END AS empty_cells
FROM ks
"""

BOARD_DENSITY = CELLS + """
SELECT b.board_id, b.n,
  (SELECT count(*) FROM chk WHERE chk.board_id = b.board_id AND reason IS NULL) AS occupied,
  (SELECT count(*) FROM chk WHERE chk.board_id = b.board_id AND reason IS NOT NULL) AS invalid,
  (SELECT count(*) FROM chk WHERE chk.board_id = b.board_id AND reason IS NULL) / (CAST(b.n AS DOUBLE) * b.n) AS density
FROM life_boards b
"""
