-- Keyword matching: q inside '%...%' as a LIKE pattern with '%' and '_' as
-- wildcards and backslash literal, A-Z folded to a-z on both sides only.
WITH kw_books AS (
  SELECT id, title, authors, isbn_13,
         translate(title, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS ft,
         translate(authors, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS fa
  FROM catalog_books
)
