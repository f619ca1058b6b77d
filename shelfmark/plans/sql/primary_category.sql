SELECT id, CASE WHEN (categories IS NULL OR categories = '') THEN 'General' ELSE split_part(categories, ',', 1) END AS category
FROM catalog_books
