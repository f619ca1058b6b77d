SELECT b.id,
       coalesce(v.industry_identifiers, []::STRUCT("type" VARCHAR, identifier VARCHAR)[]) AS industry_identifiers,
       list_filter(coalesce(v.industry_identifiers, []::STRUCT("type" VARCHAR, identifier VARCHAR)[]),
                   lambda x: x.type = 'ISBN_13')[-1].identifier AS isbn_13
FROM catalog_books b LEFT JOIN provider_volumes v ON v.google_id = NULLIF(b.google_id, '')
