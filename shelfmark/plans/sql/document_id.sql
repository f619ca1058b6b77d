SELECT id, coalesce(NULLIF(isbn_13, ''), NULLIF(google_id, ''), CAST(id AS VARCHAR)) AS doc_id FROM catalog_books
