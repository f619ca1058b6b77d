-- uses: _like
, places AS (
  SELECT id, ft AS text, true AS titled, unnest(range(1, length(ft) - 1)) AS pos FROM kw_books
  UNION ALL
  SELECT id, fa, false, unnest(range(1, length(fa) - 1)) FROM kw_books
)
SELECT substring(text, pos, 3) AS gram, id, bool_or(titled) AS in_title, bool_or(NOT titled) AS in_authors
FROM places GROUP BY ALL
