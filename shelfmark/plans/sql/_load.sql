-- Deduplicated rows whose keys and seq are not stored, numbered after the stored
-- maximum id in seq order.  The input is already free of shared keys.
WITH fresh AS (
  SELECT d.* FROM deduped d
  WHERE NOT EXISTS (SELECT 1 FROM catalog_books b WHERE NULLIF(b.isbn_13, '') = NULLIF(d.isbn_13, ''))
    AND NOT EXISTS (SELECT 1 FROM catalog_books b WHERE NULLIF(b.google_id, '') = NULLIF(d.google_id, ''))
    AND NOT EXISTS (SELECT 1 FROM catalog_books b WHERE b.seq = d.seq)
), loaded AS (
  SELECT (SELECT coalesce(max(id), 0) FROM catalog_books) + row_number() OVER (ORDER BY seq) AS id,
         title, subtitle,
         CASE WHEN authors IS NULL THEN NULL
              ELSE array_to_string(list_filter(authors, lambda x: x IS NOT NULL), ', ') END AS authors,
         isbn_13, isbn_10,
         CASE WHEN categories IS NULL THEN NULL
              ELSE array_to_string(list_filter(categories, lambda x: x IS NOT NULL), ', ') END AS categories,
         description, thumbnail, published_date, page_count, google_id, preview_link,
         edition_volume, publisher_info, book_no, seq
  FROM fresh
)
