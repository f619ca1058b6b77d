-- uses: _anchors
SELECT page_id, CAST(row_number() OVER (PARTITION BY page_id ORDER BY anchor_pos) AS INTEGER) AS link_pos,
       split_part(substring(href, strpos(href, 'shelfnumber=') + 12), '&', 1) AS value
FROM page_anchors WHERE contains(href, 'shelfnumber=')
