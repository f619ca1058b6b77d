-- uses: _records, _identity
SELECT identity, min(seq) AS seq,
       arg_min(title, seq) FILTER (WHERE NULLIF(title, '') IS NOT NULL) AS title,
       arg_min(subtitle, seq) FILTER (WHERE NULLIF(subtitle, '') IS NOT NULL) AS subtitle,
       arg_max(description, (length(description), -seq)) FILTER (WHERE NULLIF(description, '') IS NOT NULL) AS description,
       arg_min(isbn_13, seq) FILTER (WHERE NULLIF(isbn_13, '') IS NOT NULL) AS isbn_13,
       arg_min(isbn_10, seq) FILTER (WHERE NULLIF(isbn_10, '') IS NOT NULL) AS isbn_10,
       arg_min(google_id, seq) FILTER (WHERE NULLIF(google_id, '') IS NOT NULL) AS google_id,
       arg_min(published_date, seq) FILTER (WHERE NULLIF(published_date, '') IS NOT NULL) AS published_date,
       arg_min(page_count, seq) FILTER (WHERE page_count IS NOT NULL) AS page_count
FROM ident GROUP BY identity
