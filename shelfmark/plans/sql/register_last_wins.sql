-- uses: _records
SELECT acc_no, edition_volume, publisher_info, book_no FROM reglast
