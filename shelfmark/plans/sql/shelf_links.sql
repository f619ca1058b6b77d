-- uses: _anchors
SELECT page_id, coalesce(found_shelf, '393') AS shelf_id, found_shelf IS NOT NULL AS found FROM page_shelf
