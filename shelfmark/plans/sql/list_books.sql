SELECT position, id, title, authors, isbn_13 FROM (
  SELECT row_number() OVER (ORDER BY id) AS position, id, title, authors, isbn_13 FROM catalog_books
) WHERE position BETWEEN 1 AND 100
