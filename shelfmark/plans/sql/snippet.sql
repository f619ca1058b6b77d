SELECT id, CASE WHEN length(description) > 250 THEN substring(description, 1, 250) || '...' ELSE description END AS snippet FROM catalog_books
