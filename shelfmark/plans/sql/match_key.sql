SELECT seq,
       regexp_replace(regexp_replace(regexp_replace(lower(coalesce(title, '')), '[\x{2018}\x{2019}\x{201C}\x{201D}]', '', 'g'),
                      '{WS}+', ' ', 'g'), '^ | $', '', 'g') AS match_title,
       regexp_replace(regexp_replace(regexp_replace(lower(coalesce(author, '')), '[\x{2018}\x{2019}\x{201C}\x{201D}]', '', 'g'),
                      '{WS}+', ' ', 'g'), '^ | $', '', 'g') AS match_author
FROM accession_register
