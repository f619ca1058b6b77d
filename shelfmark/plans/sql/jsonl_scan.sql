-- uses: _records
SELECT r.seq, r.original_id,
       json_extract_string(r.line, '$.original_title') AS original_title,
       json_extract_string(r.line, '$.original_author') AS original_author,
       r.payload_keys,
       f.google_id, f.title, f.subtitle,
       CASE WHEN f.seq IS NULL THEN NULL ELSE f.authors END AS authors,
       f.description, f.published_date, f.page_count,
       CASE WHEN f.seq IS NULL THEN NULL ELSE f.categories END AS categories,
       f.average_rating, f.thumbnail, f.preview_link, f.ids AS industry_identifiers,
       TRY_CAST(json_extract(r.line, '$.found') AS BOOLEAN) AS found
FROM recs r LEFT JOIN flat f ON f.seq = r.seq
