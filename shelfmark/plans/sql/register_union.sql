-- uses: _bibtex, _anchors, _sync
SELECT 'register' AS origin, seq AS pos, acc_no, title, author, edition_volume, publisher_info, book_no, acc_date, price
FROM accession_register
UNION ALL
SELECT 'arrival', CAST(entry_pos AS BIGINT), acc_no, title, author, NULL, NULL, NULL, NULL, NULL FROM synced
