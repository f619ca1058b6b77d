SELECT google_id,
       CASE WHEN authors IS NULL THEN NULL
            ELSE array_to_string(list_filter(authors, lambda x: x IS NOT NULL), ', ') END AS authors,
       CASE WHEN categories IS NULL THEN NULL
            ELSE array_to_string(list_filter(categories, lambda x: x IS NOT NULL), ', ') END AS categories
FROM provider_volumes
