-- uses: _records, _enrich, _responses, _outcomes
, requests AS (
  SELECT 'intitle:' || clean_title || CASE WHEN clean_author <> '' THEN '+inauthor:' || clean_author ELSE '' END AS request
  FROM cleaned_reg WHERE clean_title <> ''
), first_seen AS (
  SELECT request, CAST(min(received_at) AS DATE) AS day FROM provider_responses GROUP BY request
), looked AS (
  SELECT s.day, o.found AND o.outcome = 'ok' AS found,
         EXISTS (SELECT 1 FROM catalog_books b WHERE NULLIF(b.google_id, '') = o.google_id
                 OR NULLIF(b.isbn_13, '') = list_filter(o.industry_identifiers, lambda x: x.type = 'ISBN_13')[-1].identifier) AS held
  FROM requests r JOIN first_seen s USING (request) JOIN outcome o USING (request)
)
SELECT day, count(*) AS looked_up, count(*) FILTER (WHERE found) AS found,
       count(*) FILTER (WHERE found AND held) AS loaded, count(*) FILTER (WHERE found) / count(*) AS found_rate
FROM looked GROUP BY day
