-- uses: _records
SELECT seq, title, subtitle, authors, description, isbn_13, isbn_10, categories, page_count,
       published_date, thumbnail, preview_link, google_id
FROM cleaned
