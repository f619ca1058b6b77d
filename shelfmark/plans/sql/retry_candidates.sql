-- uses: _records
SELECT original_id, count(*) AS misses, max(seq) AS last_seq FROM recs
WHERE original_id IS NOT NULL
GROUP BY original_id
HAVING count(*) FILTER (WHERE payload_keys > 0) = 0
