-- uses: _records
SELECT seq, edition_volume, publisher_info, book_no FROM cleaned
