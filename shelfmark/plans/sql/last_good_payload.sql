-- uses: _bibtex
SELECT feed_id,
       arg_max(seq, (fetched_at, seq)) FILTER (WHERE reason IS NULL) AS seq,
       arg_max(fetched_at, (fetched_at, seq)) FILTER (WHERE reason IS NULL) AS fetched_at,
       count(*) FILTER (WHERE reason IS NULL) > 0 AND arg_max(reason IS NOT NULL, (fetched_at, seq)) AS fell_back
FROM bib_guard GROUP BY feed_id
