-- Register rows not yet attempted, their cleaned title and author, and the best
-- English volume by title and author words (fewest extra title words, then the
-- lowest google_id).
WITH pending AS (
  SELECT a.seq, a.acc_no, a.title, a.author FROM accession_register a
  WHERE NOT EXISTS (SELECT 1 FROM recs r WHERE r.original_id = a.acc_no)
), cleaned_reg AS (
  SELECT seq, acc_no, title, author,
         regexp_replace(regexp_replace(regexp_replace(coalesce(title, ''), '{WS}+', ' ', 'g'), '^ | $', '', 'g'),
                        '^[.,/:;]+|[.,/:;]+$', '', 'g') AS clean_title,
         regexp_replace(regexp_replace(regexp_replace(coalesce(author, ''), '{WS}+', ' ', 'g'), '^ | $', '', 'g'),
                        '^[.,/:;]+|[.,/:;]+$', '', 'g') AS clean_author
  FROM accession_register
), qtok AS (
  SELECT seq, acc_no, clean_title, clean_author,
         list_distinct(regexp_extract_all(lower(clean_title), '[\p{L}\p{Nd}]+')) AS qt,
         list_distinct(regexp_extract_all(lower(clean_author), '[\p{L}\p{Nd}]+')) AS qa
  FROM cleaned_reg WHERE clean_title <> ''
), vtok AS (
  SELECT google_id,
         list_distinct(regexp_extract_all(lower(coalesce(title, '')), '[\p{L}\p{Nd}]+')) AS vt,
         list_distinct(regexp_extract_all(lower(coalesce(array_to_string(authors, ' '), '')), '[\p{L}\p{Nd}]+')) AS va
  FROM provider_volumes WHERE language = 'en'
), best AS (
  SELECT q.seq, arg_min(v.google_id, (len(list_filter(v.vt, lambda x: NOT list_contains(q.qt, x))), v.google_id)) AS google_id
  FROM qtok q JOIN vtok v
    ON len(q.qt) > 0 AND list_has_all(v.vt, q.qt) AND (len(q.qa) = 0 OR list_has_all(v.va, q.qa))
  GROUP BY q.seq
), matched_reg AS (
  SELECT q.seq, q.acc_no, q.clean_title, q.clean_author, b.google_id
  FROM qtok q LEFT JOIN best b ON b.seq = q.seq
)
