-- uses: _semantic
SELECT r.query_id, count(s.id) AS n_results, CAST((count(s.id) + 14) // 15 AS BIGINT) AS n_pages
FROM search_requests r LEFT JOIN sem s ON s.query_id = r.query_id
GROUP BY r.query_id
