SELECT id, concat_ws(' | ',
  CASE WHEN NULLIF(title, '') IS NOT NULL THEN 'Title: ' || title END,
  CASE WHEN NULLIF(subtitle, '') IS NOT NULL THEN 'Subtitle: ' || subtitle END,
  CASE WHEN NULLIF(authors, '') IS NOT NULL THEN 'Authors: ' || authors END,
  CASE WHEN NULLIF(categories, '') IS NOT NULL THEN 'Categories: ' || categories END,
  CASE WHEN NULLIF(description, '') IS NOT NULL THEN 'Description: ' || description END) AS document
FROM catalog_books
