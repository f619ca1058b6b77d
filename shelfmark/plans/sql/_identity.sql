-- Ranked identity of each cleaned row: ISBN-13, else provider id, else the
-- match keys of title and of authors joined with ', '.
WITH ident AS (
  SELECT *, coalesce('isbn:' || NULLIF(isbn_13, ''), 'gid:' || NULLIF(google_id, ''),
           'ta:' || regexp_replace(regexp_replace(regexp_replace(lower(coalesce(title, '')),
                       '[\x{2018}\x{2019}\x{201C}\x{201D}]', '', 'g'), '{WS}+', ' ', 'g'), '^ | $', '', 'g')
                 || '|' ||
                 regexp_replace(regexp_replace(regexp_replace(lower(coalesce(array_to_string(authors, ', '), '')),
                       '[\x{2018}\x{2019}\x{201C}\x{201D}]', '', 'g'), '{WS}+', ' ', 'g'), '^ | $', '', 'g')) AS identity
  FROM cleaned
)
