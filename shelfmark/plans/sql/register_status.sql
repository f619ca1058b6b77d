-- uses: _records
, volume AS (
  SELECT DISTINCT f.original_id, c.isbn_13, c.google_id FROM cleaned c JOIN flat f USING (seq)
), held AS (
  SELECT v.original_id, b.id FROM volume v JOIN catalog_books b ON b.isbn_13 = v.isbn_13 AND v.isbn_13 <> ''
  UNION
  SELECT v.original_id, b.id FROM volume v JOIN catalog_books b ON b.google_id = v.google_id AND v.google_id <> ''
  WHERE NOT EXISTS (SELECT 1 FROM catalog_books x WHERE x.isbn_13 = v.isbn_13 AND v.isbn_13 <> '')
), books AS (
  SELECT original_id, list_sort(list(id)) AS ids FROM held GROUP BY original_id
)
SELECT a.seq, a.acc_no,
       CASE WHEN a.acc_no IS NULL OR a.acc_no NOT IN (SELECT original_id FROM recs WHERE original_id IS NOT NULL)
              THEN CASE WHEN regexp_replace(regexp_replace(regexp_replace(coalesce(a.title, ''), '{WS}+', ' ', 'g'), '^ | $', '', 'g'), '^[.,/:;]+|[.,/:;]+$', '', 'g') = ''
                        THEN 'untitled' ELSE 'pending' END
            WHEN a.acc_no NOT IN (SELECT original_id FROM volume WHERE original_id IS NOT NULL) THEN 'missed'
            WHEN b.ids IS NULL THEN 'matched' ELSE 'catalogued' END AS status,
       coalesce(b.ids, []) AS ids
FROM accession_register a LEFT JOIN books b ON b.original_id = a.acc_no
