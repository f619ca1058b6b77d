-- Provider responses, one per (request, attempt) among all rows ('all') and among
-- status-200 rows ('ok'); exact repeats once, else the latest received wins.
WITH by_attempt AS (
  SELECT request, attempt, arg_max(status, (received_at, status, body)) AS status,
         arg_max(body, (received_at, status, body)) AS body
  FROM provider_responses GROUP BY request, attempt
), ok_attempt AS (
  SELECT request, attempt, 200 AS status, arg_max(body, (received_at, status, body)) AS body
  FROM provider_responses WHERE status = 200 GROUP BY request, attempt
), parse_input AS (
  SELECT 'all' AS src, * FROM by_attempt
  UNION ALL
  SELECT 'ok', * FROM ok_attempt
), bodies AS (
  SELECT src, request, attempt, status, body,
         CASE WHEN json_valid(body)
               AND NOT regexp_matches(regexp_replace(body, '"(\\.|[^"\\])*"', '', 'g'), '(NaN|Infinity)')
              THEN true ELSE false END AS parsed
  FROM parse_input
), items AS (
  SELECT *, CASE WHEN parsed AND json_type(body, '$.items') = 'ARRAY' AND json_array_length(body, '$.items') > 0
                 THEN true ELSE false END AS found
  FROM bodies
), payloads AS (
  SELECT src, request, attempt, status, parsed, found,
         CASE WHEN found THEN json_extract(body, '$.items[0]') END AS item
  FROM items
), fields AS (
  SELECT src, request, attempt, status, parsed, found,
         json_extract_string(item, '$.id') AS google_id,
         json_extract_string(item, '$.volumeInfo.title') AS title,
         json_extract_string(item, '$.volumeInfo.subtitle') AS subtitle,
         CASE WHEN NOT found THEN NULL WHEN json_exists(item, '$.volumeInfo.authors')
              THEN from_json(json_extract(item, '$.volumeInfo.authors'), '["VARCHAR"]') ELSE []::VARCHAR[] END AS authors,
         json_extract_string(item, '$.volumeInfo.description') AS description,
         json_extract_string(item, '$.volumeInfo.publishedDate') AS published_date,
         TRY_CAST(json_extract(item, '$.volumeInfo.pageCount') AS INTEGER) AS page_count,
         CASE WHEN NOT found THEN NULL WHEN json_exists(item, '$.volumeInfo.categories')
              THEN from_json(json_extract(item, '$.volumeInfo.categories'), '["VARCHAR"]') ELSE []::VARCHAR[] END AS categories,
         TRY_CAST(json_extract(item, '$.volumeInfo.averageRating') AS DOUBLE) AS average_rating,
         json_extract_string(item, '$.volumeInfo.imageLinks.thumbnail') AS thumbnail,
         json_extract_string(item, '$.volumeInfo.previewLink') AS preview_link,
         CASE WHEN NOT found THEN NULL WHEN json_exists(item, '$.volumeInfo.industryIdentifiers')
              THEN from_json(json_extract(item, '$.volumeInfo.industryIdentifiers'), '[{"type":"VARCHAR","identifier":"VARCHAR"}]')
              ELSE []::STRUCT("type" VARCHAR, identifier VARCHAR)[] END AS industry_identifiers
  FROM payloads
)
