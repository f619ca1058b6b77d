-- uses: _records
, copy AS (
  SELECT c.isbn_13, c.google_id, NULLIF(c.book_no, '') AS book_no, regexp_replace(f.original_id, '^{WS}+|{WS}+$', '', 'g') AS acc_no
  FROM cleaned c JOIN flat f USING (seq)
), held AS (
  SELECT * FROM copy WHERE acc_no IN (SELECT acc_no FROM reglast)
), via AS (
  SELECT b.id, h.* FROM held h JOIN catalog_books b ON NULLIF(b.isbn_13, '') = h.isbn_13
  UNION ALL
  SELECT b.id, h.* FROM held h JOIN catalog_books b ON NULLIF(b.google_id, '') = h.google_id
  WHERE NOT EXISTS (SELECT 1 FROM catalog_books x WHERE NULLIF(x.isbn_13, '') = h.isbn_13)
)
SELECT b.id, count(DISTINCT v.acc_no) AS copies,
       coalesce(list_sort(list(DISTINCT v.acc_no) FILTER (WHERE v.acc_no IS NOT NULL)), []) AS acc_nos,
       coalesce(list_sort(list(DISTINCT v.book_no) FILTER (WHERE v.book_no IS NOT NULL)), []) AS call_numbers
FROM catalog_books b LEFT JOIN via v ON v.id = b.id GROUP BY b.id
