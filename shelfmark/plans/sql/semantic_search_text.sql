-- The 300 nearest rows of the text index per request by hashed words, distances
-- rounded to 6 decimals, within 0.7, first 100; books as in semantic search.
WITH places AS (
  SELECT query_id, list_transform(regexp_extract_all(q, '[\p{L}\p{Nd}]+'),
                                  lambda w: CAST('0x' || md5(lower(w))[1:8] AS BIGINT) % 384) AS held
  FROM search_requests WHERE length(q) >= 3
), asked AS (
  SELECT query_id, list_transform(range(384), lambda k: CAST(len(list_filter(held, lambda p: p = k)) AS DOUBLE)) AS v FROM places
), dist AS (
  SELECT a.query_id, t.doc_id,
         CASE WHEN list_sum(a.v) = 0 OR list_sum(t.embedding) = 0 THEN 1
              ELSE round(1 - list_cosine_similarity(a.v, CAST(t.embedding AS DOUBLE[])), 6) END AS distance
  FROM asked a CROSS JOIN text_index t WHERE t.encoder = 'words-384'
), kept AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY distance, doc_id) AS position FROM dist)
  WHERE position <= 100 AND distance <= 0.7
), via AS (
  SELECT k.query_id, b.id, k.position, k.distance, 0 AS pref
  FROM kept k JOIN catalog_books b ON NULLIF(b.isbn_13, '') = k.doc_id
  UNION ALL
  SELECT k.query_id, b.id, k.position, k.distance, 1
  FROM kept k JOIN catalog_books b ON NULLIF(b.google_id, '') = k.doc_id
)
SELECT query_id, id, CAST(arg_min(position, pref) AS INTEGER) AS rank, arg_min(distance, pref) AS distance
FROM via GROUP BY query_id, id
