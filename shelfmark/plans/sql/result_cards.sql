-- uses: _cards
SELECT id, subtitle_html, title_html, authors_html, description_html, category_html, thumbnail FROM cards
