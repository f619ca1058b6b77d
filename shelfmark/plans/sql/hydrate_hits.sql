WITH dist AS (
  SELECT r.query_id, v.doc_id,
         1 - list_cosine_similarity(CAST(r.embedding AS DOUBLE[]), CAST(v.embedding AS DOUBLE[])) AS distance
  FROM search_requests r CROSS JOIN book_vectors v
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY distance, doc_id) AS pool_rank FROM dist
), hits AS (
  SELECT query_id, doc_id, row_number() OVER (PARTITION BY query_id ORDER BY pool_rank) AS position
  FROM ranked WHERE pool_rank <= 300 AND distance <= 0.7
), via AS (
  SELECT h.query_id, b.id, h.position, 0 AS pref FROM hits h JOIN catalog_books b ON NULLIF(b.isbn_13, '') = h.doc_id
  UNION ALL
  SELECT h.query_id, b.id, h.position, 1 FROM hits h JOIN catalog_books b ON NULLIF(b.google_id, '') = h.doc_id
)
SELECT query_id, id, CAST(arg_min(position, pref) AS INTEGER) AS rank FROM via GROUP BY query_id, id
