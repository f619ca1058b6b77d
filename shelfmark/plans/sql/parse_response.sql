-- uses: _responses
SELECT request, attempt, parsed, found, google_id, title, subtitle, authors, description, published_date,
       page_count, categories, average_rating, thumbnail, preview_link, industry_identifiers
FROM fields WHERE src = 'ok'
