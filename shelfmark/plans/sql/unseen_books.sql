-- uses: _records, _dedup
SELECT d.seq, d.isbn_13, d.google_id FROM deduped d
WHERE NOT EXISTS (SELECT 1 FROM catalog_books b WHERE NULLIF(b.isbn_13, '') = NULLIF(d.isbn_13, ''))
  AND NOT EXISTS (SELECT 1 FROM catalog_books b WHERE NULLIF(b.google_id, '') = NULLIF(d.google_id, ''))
