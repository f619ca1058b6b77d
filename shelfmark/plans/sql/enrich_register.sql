-- uses: _records, _enrich
SELECT m.seq, m.acc_no AS original_id, m.clean_title AS original_title, m.clean_author AS original_author,
       v.google_id, v.title, v.subtitle, v.authors, v.description, v.published_date, v.page_count,
       v.categories, v.average_rating, v.thumbnail, v.preview_link, v.industry_identifiers,
       m.google_id IS NOT NULL AS found
FROM matched_reg m LEFT JOIN provider_volumes v ON v.google_id = m.google_id
WHERE m.seq IN (SELECT seq FROM pending)
