WITH dist AS (
  SELECT r.query_id, v.doc_id,
         1 - list_cosine_similarity(CAST(r.embedding AS DOUBLE[]), CAST(v.embedding AS DOUBLE[])) AS distance
  FROM search_requests r CROSS JOIN book_vectors v
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY distance, doc_id) AS rank FROM dist
)
SELECT query_id, doc_id, distance, CAST(rank AS INTEGER) AS rank FROM ranked WHERE rank <= 10
