-- uses: _semantic, _page, _cards
SELECT p.query_id, p.position, p.id, c.title_html, c.authors_html, c.description_html, c.category_html, c.thumbnail
FROM page p JOIN cards c ON c.id = p.id
