SELECT 'id' AS rule, id, CAST(id AS VARCHAR) AS value FROM catalog_books
WHERE id IS NULL OR id IN (SELECT id FROM catalog_books GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT 'isbn_13', id, isbn_13 FROM catalog_books
WHERE isbn_13 IN (SELECT isbn_13 FROM catalog_books WHERE isbn_13 IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'google_id', id, google_id FROM catalog_books
WHERE google_id IN (SELECT google_id FROM catalog_books WHERE google_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
