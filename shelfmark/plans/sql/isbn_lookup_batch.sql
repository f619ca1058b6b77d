SELECT l.q, min(b.id) AS id
FROM (SELECT DISTINCT q FROM search_log) l
JOIN catalog_books b ON b.isbn_13 = l.q OR b.isbn_10 = l.q
GROUP BY l.q
