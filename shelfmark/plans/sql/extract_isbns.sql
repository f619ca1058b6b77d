SELECT google_id,
       list_filter(industry_identifiers, lambda x: x.type = 'ISBN_13')[-1].identifier AS isbn_13,
       list_filter(industry_identifiers, lambda x: x.type = 'ISBN_10')[-1].identifier AS isbn_10
FROM provider_volumes
