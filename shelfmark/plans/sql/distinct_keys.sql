-- uses: _records
SELECT 'processed_id' AS kind, count(DISTINCT NULLIF(original_id, '')) AS n FROM recs
UNION ALL SELECT 'acc_no', count(DISTINCT NULLIF(acc_no, '')) FROM accession_register
UNION ALL SELECT 'isbn_13', count(DISTINCT NULLIF(isbn_13, '')) FROM catalog_books
UNION ALL SELECT 'google_id', count(DISTINCT NULLIF(google_id, '')) FROM catalog_books
