SELECT seq,
       regexp_replace(regexp_replace(regexp_replace(coalesce(title, ''), '{WS}+', ' ', 'g'), '^ | $', '', 'g'),
                      '^[.,/:;]+|[.,/:;]+$', '', 'g') AS clean_title,
       regexp_replace(regexp_replace(regexp_replace(coalesce(author, ''), '{WS}+', ' ', 'g'), '^ | $', '', 'g'),
                      '^[.,/:;]+|[.,/:;]+$', '', 'g') AS clean_author
FROM accession_register
