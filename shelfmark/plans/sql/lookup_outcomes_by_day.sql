-- uses: _responses, _outcomes
, first_seen AS (
  SELECT request, CAST(min(received_at) AS DATE) AS day FROM provider_responses GROUP BY request
)
SELECT s.day, count(*) AS requests,
       count(*) FILTER (WHERE o.outcome = 'ok') AS ok,
       count(*) FILTER (WHERE o.outcome = 'ok' AND o.found) AS found,
       count(*) FILTER (WHERE o.outcome = 'failed') AS failed,
       count(*) FILTER (WHERE o.outcome = 'rate_limited') AS rate_limited,
       count(*) FILTER (WHERE o.outcome = 'incomplete') AS incomplete,
       CAST(sum(o.attempts) AS BIGINT) AS attempts,
       count(*) FILTER (WHERE o.outcome = 'ok' AND o.found) / count(*) AS found_rate
FROM outcome o JOIN first_seen s ON s.request IS NOT DISTINCT FROM o.request
GROUP BY s.day
