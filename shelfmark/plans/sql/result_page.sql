-- uses: _semantic, _page
SELECT query_id, position, id, CAST(first_pos AS INTEGER) AS first_pos, last_pos, has_next FROM page
