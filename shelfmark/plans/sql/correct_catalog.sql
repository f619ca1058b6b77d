-- uses: _records
SELECT b.id, c.edition_volume, c.publisher_info, c.book_no
FROM catalog_books b JOIN cleaned c USING (seq)
WHERE b.edition_volume IS DISTINCT FROM c.edition_volume OR b.publisher_info IS DISTINCT FROM c.publisher_info
   OR b.book_no IS DISTINCT FROM c.book_no
