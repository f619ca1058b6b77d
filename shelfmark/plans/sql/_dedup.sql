-- Rows kept by the first-kept-wins rule over google_id and isbn_13, unrolled as
-- rounds: a live row is kept when it has the lowest seq among live rows for each
-- of its keys; kept rows and live rows sharing a key with them then leave.
WITH dbase AS MATERIALIZED (
  SELECT seq, NULLIF(google_id, '') AS g, NULLIF(isbn_13, '') AS i FROM cleaned
), live0 AS MATERIALIZED (
  SELECT * FROM dbase WHERE g IS NOT NULL OR i IS NOT NULL
), gmin1 AS MATERIALIZED (SELECT g, min(seq) AS m FROM live0 WHERE g IS NOT NULL GROUP BY g
), imin1 AS MATERIALIZED (SELECT i, min(seq) AS m FROM live0 WHERE i IS NOT NULL GROUP BY i
), win1 AS MATERIALIZED (
  SELECT l.* FROM live0 l LEFT JOIN gmin1 a ON a.g = l.g LEFT JOIN imin1 b ON b.i = l.i
  WHERE (l.g IS NULL OR a.m = l.seq) AND (l.i IS NULL OR b.m = l.seq)
), live1 AS MATERIALIZED (
  SELECT l.* FROM live0 l
  WHERE NOT EXISTS (SELECT 1 FROM win1 w WHERE w.g = l.g)
    AND NOT EXISTS (SELECT 1 FROM win1 w WHERE w.i = l.i)
), gmin2 AS MATERIALIZED (SELECT g, min(seq) AS m FROM live1 WHERE g IS NOT NULL GROUP BY g
), imin2 AS MATERIALIZED (SELECT i, min(seq) AS m FROM live1 WHERE i IS NOT NULL GROUP BY i
), win2 AS MATERIALIZED (
  SELECT l.* FROM live1 l LEFT JOIN gmin2 a ON a.g = l.g LEFT JOIN imin2 b ON b.i = l.i
  WHERE (l.g IS NULL OR a.m = l.seq) AND (l.i IS NULL OR b.m = l.seq)
), live2 AS MATERIALIZED (
  SELECT l.* FROM live1 l
  WHERE NOT EXISTS (SELECT 1 FROM win2 w WHERE w.g = l.g)
    AND NOT EXISTS (SELECT 1 FROM win2 w WHERE w.i = l.i)
), gmin3 AS MATERIALIZED (SELECT g, min(seq) AS m FROM live2 WHERE g IS NOT NULL GROUP BY g
), imin3 AS MATERIALIZED (SELECT i, min(seq) AS m FROM live2 WHERE i IS NOT NULL GROUP BY i
), win3 AS MATERIALIZED (
  SELECT l.* FROM live2 l LEFT JOIN gmin3 a ON a.g = l.g LEFT JOIN imin3 b ON b.i = l.i
  WHERE (l.g IS NULL OR a.m = l.seq) AND (l.i IS NULL OR b.m = l.seq)
), live3 AS MATERIALIZED (
  SELECT l.* FROM live2 l
  WHERE NOT EXISTS (SELECT 1 FROM win3 w WHERE w.g = l.g)
    AND NOT EXISTS (SELECT 1 FROM win3 w WHERE w.i = l.i)
), gmin4 AS MATERIALIZED (SELECT g, min(seq) AS m FROM live3 WHERE g IS NOT NULL GROUP BY g
), imin4 AS MATERIALIZED (SELECT i, min(seq) AS m FROM live3 WHERE i IS NOT NULL GROUP BY i
), win4 AS MATERIALIZED (
  SELECT l.* FROM live3 l LEFT JOIN gmin4 a ON a.g = l.g LEFT JOIN imin4 b ON b.i = l.i
  WHERE (l.g IS NULL OR a.m = l.seq) AND (l.i IS NULL OR b.m = l.seq)
), live4 AS MATERIALIZED (
  SELECT l.* FROM live3 l
  WHERE NOT EXISTS (SELECT 1 FROM win4 w WHERE w.g = l.g)
    AND NOT EXISTS (SELECT 1 FROM win4 w WHERE w.i = l.i)
), gmin5 AS MATERIALIZED (SELECT g, min(seq) AS m FROM live4 WHERE g IS NOT NULL GROUP BY g
), imin5 AS MATERIALIZED (SELECT i, min(seq) AS m FROM live4 WHERE i IS NOT NULL GROUP BY i
), win5 AS MATERIALIZED (
  SELECT l.* FROM live4 l LEFT JOIN gmin5 a ON a.g = l.g LEFT JOIN imin5 b ON b.i = l.i
  WHERE (l.g IS NULL OR a.m = l.seq) AND (l.i IS NULL OR b.m = l.seq)
), live5 AS MATERIALIZED (
  SELECT l.* FROM live4 l
  WHERE NOT EXISTS (SELECT 1 FROM win5 w WHERE w.g = l.g)
    AND NOT EXISTS (SELECT 1 FROM win5 w WHERE w.i = l.i)
), gmin6 AS MATERIALIZED (SELECT g, min(seq) AS m FROM live5 WHERE g IS NOT NULL GROUP BY g
), imin6 AS MATERIALIZED (SELECT i, min(seq) AS m FROM live5 WHERE i IS NOT NULL GROUP BY i
), win6 AS MATERIALIZED (
  SELECT l.* FROM live5 l LEFT JOIN gmin6 a ON a.g = l.g LEFT JOIN imin6 b ON b.i = l.i
  WHERE (l.g IS NULL OR a.m = l.seq) AND (l.i IS NULL OR b.m = l.seq)
), live6 AS MATERIALIZED (
  SELECT l.* FROM live5 l
  WHERE NOT EXISTS (SELECT 1 FROM win6 w WHERE w.g = l.g)
    AND NOT EXISTS (SELECT 1 FROM win6 w WHERE w.i = l.i)
), gmin7 AS MATERIALIZED (SELECT g, min(seq) AS m FROM live6 WHERE g IS NOT NULL GROUP BY g
), imin7 AS MATERIALIZED (SELECT i, min(seq) AS m FROM live6 WHERE i IS NOT NULL GROUP BY i
), win7 AS MATERIALIZED (
  SELECT l.* FROM live6 l LEFT JOIN gmin7 a ON a.g = l.g LEFT JOIN imin7 b ON b.i = l.i
  WHERE (l.g IS NULL OR a.m = l.seq) AND (l.i IS NULL OR b.m = l.seq)
), live7 AS MATERIALIZED (
  SELECT l.* FROM live6 l
  WHERE NOT EXISTS (SELECT 1 FROM win7 w WHERE w.g = l.g)
    AND NOT EXISTS (SELECT 1 FROM win7 w WHERE w.i = l.i)
), gmin8 AS MATERIALIZED (SELECT g, min(seq) AS m FROM live7 WHERE g IS NOT NULL GROUP BY g
), imin8 AS MATERIALIZED (SELECT i, min(seq) AS m FROM live7 WHERE i IS NOT NULL GROUP BY i
), win8 AS MATERIALIZED (
  SELECT l.* FROM live7 l LEFT JOIN gmin8 a ON a.g = l.g LEFT JOIN imin8 b ON b.i = l.i
  WHERE (l.g IS NULL OR a.m = l.seq) AND (l.i IS NULL OR b.m = l.seq)
), live8 AS MATERIALIZED (
  SELECT l.* FROM live7 l
  WHERE NOT EXISTS (SELECT 1 FROM win8 w WHERE w.g = l.g)
    AND NOT EXISTS (SELECT 1 FROM win8 w WHERE w.i = l.i)
), gmin9 AS MATERIALIZED (SELECT g, min(seq) AS m FROM live8 WHERE g IS NOT NULL GROUP BY g
), imin9 AS MATERIALIZED (SELECT i, min(seq) AS m FROM live8 WHERE i IS NOT NULL GROUP BY i
), win9 AS MATERIALIZED (
  SELECT l.* FROM live8 l LEFT JOIN gmin9 a ON a.g = l.g LEFT JOIN imin9 b ON b.i = l.i
  WHERE (l.g IS NULL OR a.m = l.seq) AND (l.i IS NULL OR b.m = l.seq)
), live9 AS MATERIALIZED (
  SELECT l.* FROM live8 l
  WHERE NOT EXISTS (SELECT 1 FROM win9 w WHERE w.g = l.g)
    AND NOT EXISTS (SELECT 1 FROM win9 w WHERE w.i = l.i)
), gmin10 AS MATERIALIZED (SELECT g, min(seq) AS m FROM live9 WHERE g IS NOT NULL GROUP BY g
), imin10 AS MATERIALIZED (SELECT i, min(seq) AS m FROM live9 WHERE i IS NOT NULL GROUP BY i
), win10 AS MATERIALIZED (
  SELECT l.* FROM live9 l LEFT JOIN gmin10 a ON a.g = l.g LEFT JOIN imin10 b ON b.i = l.i
  WHERE (l.g IS NULL OR a.m = l.seq) AND (l.i IS NULL OR b.m = l.seq)
), live10 AS MATERIALIZED (
  SELECT l.* FROM live9 l
  WHERE NOT EXISTS (SELECT 1 FROM win10 w WHERE w.g = l.g)
    AND NOT EXISTS (SELECT 1 FROM win10 w WHERE w.i = l.i)
), gmin11 AS MATERIALIZED (SELECT g, min(seq) AS m FROM live10 WHERE g IS NOT NULL GROUP BY g
), imin11 AS MATERIALIZED (SELECT i, min(seq) AS m FROM live10 WHERE i IS NOT NULL GROUP BY i
), win11 AS MATERIALIZED (
  SELECT l.* FROM live10 l LEFT JOIN gmin11 a ON a.g = l.g LEFT JOIN imin11 b ON b.i = l.i
  WHERE (l.g IS NULL OR a.m = l.seq) AND (l.i IS NULL OR b.m = l.seq)
), live11 AS MATERIALIZED (
  SELECT l.* FROM live10 l
  WHERE NOT EXISTS (SELECT 1 FROM win11 w WHERE w.g = l.g)
    AND NOT EXISTS (SELECT 1 FROM win11 w WHERE w.i = l.i)
), gmin12 AS MATERIALIZED (SELECT g, min(seq) AS m FROM live11 WHERE g IS NOT NULL GROUP BY g
), imin12 AS MATERIALIZED (SELECT i, min(seq) AS m FROM live11 WHERE i IS NOT NULL GROUP BY i
), win12 AS MATERIALIZED (
  SELECT l.* FROM live11 l LEFT JOIN gmin12 a ON a.g = l.g LEFT JOIN imin12 b ON b.i = l.i
  WHERE (l.g IS NULL OR a.m = l.seq) AND (l.i IS NULL OR b.m = l.seq)
), live12 AS MATERIALIZED (
  SELECT l.* FROM live11 l
  WHERE NOT EXISTS (SELECT 1 FROM win12 w WHERE w.g = l.g)
    AND NOT EXISTS (SELECT 1 FROM win12 w WHERE w.i = l.i)
), gmin13 AS MATERIALIZED (SELECT g, min(seq) AS m FROM live12 WHERE g IS NOT NULL GROUP BY g
), imin13 AS MATERIALIZED (SELECT i, min(seq) AS m FROM live12 WHERE i IS NOT NULL GROUP BY i
), win13 AS MATERIALIZED (
  SELECT l.* FROM live12 l LEFT JOIN gmin13 a ON a.g = l.g LEFT JOIN imin13 b ON b.i = l.i
  WHERE (l.g IS NULL OR a.m = l.seq) AND (l.i IS NULL OR b.m = l.seq)
), live13 AS MATERIALIZED (
  SELECT l.* FROM live12 l
  WHERE NOT EXISTS (SELECT 1 FROM win13 w WHERE w.g = l.g)
    AND NOT EXISTS (SELECT 1 FROM win13 w WHERE w.i = l.i)
), gmin14 AS MATERIALIZED (SELECT g, min(seq) AS m FROM live13 WHERE g IS NOT NULL GROUP BY g
), imin14 AS MATERIALIZED (SELECT i, min(seq) AS m FROM live13 WHERE i IS NOT NULL GROUP BY i
), win14 AS MATERIALIZED (
  SELECT l.* FROM live13 l LEFT JOIN gmin14 a ON a.g = l.g LEFT JOIN imin14 b ON b.i = l.i
  WHERE (l.g IS NULL OR a.m = l.seq) AND (l.i IS NULL OR b.m = l.seq)
), live14 AS MATERIALIZED (
  SELECT l.* FROM live13 l
  WHERE NOT EXISTS (SELECT 1 FROM win14 w WHERE w.g = l.g)
    AND NOT EXISTS (SELECT 1 FROM win14 w WHERE w.i = l.i)
), gmin15 AS MATERIALIZED (SELECT g, min(seq) AS m FROM live14 WHERE g IS NOT NULL GROUP BY g
), imin15 AS MATERIALIZED (SELECT i, min(seq) AS m FROM live14 WHERE i IS NOT NULL GROUP BY i
), win15 AS MATERIALIZED (
  SELECT l.* FROM live14 l LEFT JOIN gmin15 a ON a.g = l.g LEFT JOIN imin15 b ON b.i = l.i
  WHERE (l.g IS NULL OR a.m = l.seq) AND (l.i IS NULL OR b.m = l.seq)
), live15 AS MATERIALIZED (
  SELECT l.* FROM live14 l
  WHERE NOT EXISTS (SELECT 1 FROM win15 w WHERE w.g = l.g)
    AND NOT EXISTS (SELECT 1 FROM win15 w WHERE w.i = l.i)
), gmin16 AS MATERIALIZED (SELECT g, min(seq) AS m FROM live15 WHERE g IS NOT NULL GROUP BY g
), imin16 AS MATERIALIZED (SELECT i, min(seq) AS m FROM live15 WHERE i IS NOT NULL GROUP BY i
), win16 AS MATERIALIZED (
  SELECT l.* FROM live15 l LEFT JOIN gmin16 a ON a.g = l.g LEFT JOIN imin16 b ON b.i = l.i
  WHERE (l.g IS NULL OR a.m = l.seq) AND (l.i IS NULL OR b.m = l.seq)
), live16 AS MATERIALIZED (
  SELECT l.* FROM live15 l
  WHERE NOT EXISTS (SELECT 1 FROM win16 w WHERE w.g = l.g)
    AND NOT EXISTS (SELECT 1 FROM win16 w WHERE w.i = l.i)
), kept AS MATERIALIZED (
  SELECT seq FROM dbase WHERE g IS NULL AND i IS NULL
  UNION ALL SELECT seq FROM win1
  UNION ALL SELECT seq FROM win2
  UNION ALL SELECT seq FROM win3
  UNION ALL SELECT seq FROM win4
  UNION ALL SELECT seq FROM win5
  UNION ALL SELECT seq FROM win6
  UNION ALL SELECT seq FROM win7
  UNION ALL SELECT seq FROM win8
  UNION ALL SELECT seq FROM win9
  UNION ALL SELECT seq FROM win10
  UNION ALL SELECT seq FROM win11
  UNION ALL SELECT seq FROM win12
  UNION ALL SELECT seq FROM win13
  UNION ALL SELECT seq FROM win14
  UNION ALL SELECT seq FROM win15
  UNION ALL SELECT seq FROM win16
), deduped AS MATERIALIZED (
  SELECT c.* FROM cleaned c
  WHERE c.seq IN (SELECT seq FROM kept)
    AND ((SELECT count(*) FROM live16) = 0 OR error('deduplication needs more than 16 rounds'))
)
