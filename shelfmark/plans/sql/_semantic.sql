-- Semantic search with default arguments: the 300 nearest index rows per request
-- (ties by doc_id), within distance 0.7, first 100; books by ISBN-13 or provider
-- id, preferring the ISBN hit's position.
WITH dist AS (
  SELECT r.query_id, v.doc_id,
         1 - list_cosine_similarity(CAST(r.embedding AS DOUBLE[]), CAST(v.embedding AS DOUBLE[])) AS distance
  FROM search_requests r CROSS JOIN book_vectors v
  WHERE length(r.q) >= 3
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY distance, doc_id) AS pool_rank FROM dist
), hits AS (
  SELECT query_id, doc_id, distance,
         row_number() OVER (PARTITION BY query_id ORDER BY pool_rank) AS position
  FROM ranked WHERE pool_rank <= 300 AND distance <= 0.7
), kept AS (
  SELECT * FROM hits WHERE position <= 100
), via AS (
  SELECT k.query_id, b.id, k.position, k.distance, 0 AS pref
  FROM kept k JOIN catalog_books b ON NULLIF(b.isbn_13, '') = k.doc_id
  UNION ALL
  SELECT k.query_id, b.id, k.position, k.distance, 1
  FROM kept k JOIN catalog_books b ON NULLIF(b.google_id, '') = k.doc_id
), sem AS (
  SELECT query_id, id, CAST(arg_min(position, pref) AS INTEGER) AS rank, arg_min(distance, pref) AS distance
  FROM via GROUP BY query_id, id
)
