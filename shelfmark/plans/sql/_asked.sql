-- Logged searches of three characters and more, A-Z as a-z, each with its LIKE pattern.
WITH asked AS (
  SELECT translate(q, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS q, user_id, ts,
         '%' || replace(translate(q, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '\', '\\') || '%' AS pat
  FROM search_log WHERE length(q) >= 3
), patterns AS (
  SELECT DISTINCT q, pat FROM asked
), met AS MATERIALIZED (
  SELECT p.q, b.id
  FROM patterns p JOIN (
    SELECT id, translate(title, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS ft,
           translate(authors, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS fa,
           lower(isbn_13) AS i13, lower(isbn_10) AS i10
    FROM catalog_books
  ) b ON b.ft LIKE p.pat ESCAPE '\' OR b.fa LIKE p.pat ESCAPE '\' OR b.i13 = p.q OR b.i10 = p.q
)
