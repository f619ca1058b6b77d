-- uses: _like, _cards
, found AS (
  SELECT id FROM kw_books
  WHERE ft LIKE '%' || translate('Introduction', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') || '%' ESCAPE '\'
     OR fa LIKE '%' || translate('Introduction', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') || '%' ESCAPE '\'
     OR isbn_13 = 'Introduction'
), numbered AS (
  SELECT id, row_number() OVER (ORDER BY id) AS position FROM found
)
SELECT CAST(n.position AS INTEGER) AS position, n.id, c.title_html, c.authors_html, c.description_html,
       c.category_html, c.thumbnail
FROM numbered n JOIN cards c ON c.id = n.id
WHERE n.position BETWEEN 1 AND 15
