-- uses: _like
SELECT id, title, authors, isbn_13 FROM kw_books
WHERE ft LIKE '%' || translate('Introduction', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') || '%' ESCAPE '\'
   OR fa LIKE '%' || translate('Introduction', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') || '%' ESCAPE '\'
   OR isbn_13 = 'Introduction'
