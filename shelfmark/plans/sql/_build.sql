-- Lookup results of every pending titled register row, as cleaned rows with
-- seqs after all existing lines in register order, joined to the existing ones.
WITH new_cleaned AS (
  SELECT (SELECT max(seq) FROM lookup_lines) + 1 + m.seq AS seq,
         v.title, v.subtitle, coalesce(v.authors, []::VARCHAR[]) AS authors, v.description,
         list_filter(v.industry_identifiers, lambda x: x.type = 'ISBN_13')[-1].identifier AS isbn_13,
         list_filter(v.industry_identifiers, lambda x: x.type = 'ISBN_10')[-1].identifier AS isbn_10,
         coalesce(v.categories, []::VARCHAR[]) AS categories, v.page_count, v.published_date,
         v.thumbnail, v.preview_link, v.google_id,
         r.edition_volume, r.publisher_info, r.book_no
  FROM matched_reg m
  JOIN provider_volumes v ON v.google_id = m.google_id
  LEFT JOIN reglast r ON r.acc_no = regexp_replace(m.acc_no, '^{WS}+|{WS}+$', '', 'g')
  WHERE m.seq IN (SELECT seq FROM pending)
), all_cleaned AS (
  SELECT * FROM cleaned
  UNION ALL
  SELECT * FROM new_cleaned
)
