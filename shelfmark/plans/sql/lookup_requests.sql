-- uses: _records, _enrich
SELECT seq, 'intitle:' || clean_title || CASE WHEN clean_author <> '' THEN '+inauthor:' || clean_author ELSE '' END AS request
FROM cleaned_reg WHERE clean_title <> ''
