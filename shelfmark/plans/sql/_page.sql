-- Page 1 of each request's semantic results, ordered by rank then id.
WITH numbered AS (
  SELECT query_id, id, row_number() OVER (PARTITION BY query_id ORDER BY rank, id) AS position,
         count(*) OVER (PARTITION BY query_id) AS n
  FROM sem
), page AS (
  SELECT query_id, CAST(position AS INTEGER) AS position, id, 1 AS first_pos,
         CAST(least(15, n) AS INTEGER) AS last_pos, least(15, n) < n AS has_next
  FROM numbered WHERE position BETWEEN 1 AND 15
)
