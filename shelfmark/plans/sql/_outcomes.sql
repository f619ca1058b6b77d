-- Each request's final outcome under the retry rule: the first attempt that is
-- not a rate-limit answer decides; six rate-limit answers give 'rate_limited',
-- fewer with no later attempt 'incomplete'.
WITH decided AS (
  SELECT request, min(attempt) FILTER (WHERE status <> 429) AS d_attempt, count(*) AS logged
  FROM by_attempt GROUP BY request
), outcome AS (
  SELECT d.request,
         CASE WHEN d.d_attempt IS NULL THEN CASE WHEN d.logged >= 6 THEN 'rate_limited' ELSE 'incomplete' END
              WHEN f.status = 200 THEN 'ok' ELSE 'failed' END AS outcome,
         CASE WHEN d.d_attempt IS NULL THEN d.logged
              ELSE (SELECT count(*) FROM by_attempt a WHERE a.request = d.request AND a.attempt <= d.d_attempt) END AS attempts,
         f.parsed, f.found, f.google_id, f.title, f.subtitle, f.authors, f.description, f.published_date,
         f.page_count, f.categories, f.average_rating, f.thumbnail, f.preview_link, f.industry_identifiers
  FROM decided d LEFT JOIN fields f ON f.src = 'all' AND f.request = d.request AND f.attempt = d.d_attempt
)
