SELECT id, title, authors, isbn_13, isbn_10, google_id FROM catalog_books
WHERE isbn_13 = '9780001149236' OR isbn_10 = '9780001149236'
ORDER BY id LIMIT 1
