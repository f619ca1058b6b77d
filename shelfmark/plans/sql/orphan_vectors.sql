SELECT v.doc_id, v.metadata.book_id AS book_id,
       CASE WHEN EXISTS (SELECT 1 FROM catalog_books b WHERE CAST(b.id AS VARCHAR) = v.doc_id)
            THEN 'numeric_id' ELSE 'no_book' END AS reason
FROM book_vectors v
WHERE NOT EXISTS (SELECT 1 FROM catalog_books b WHERE NULLIF(b.isbn_13, '') = v.doc_id)
  AND NOT EXISTS (SELECT 1 FROM catalog_books b WHERE NULLIF(b.google_id, '') = v.doc_id)
