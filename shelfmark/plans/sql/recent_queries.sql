-- Each user's rows folded in seq order: '' is ignored, a held query changes
-- nothing, a new one is appended and the oldest dropped past ten entries.
-- The numbered rows are materialised once; inlined, they would be recomputed
-- on every step of the recursion.
WITH RECURSIVE ordered AS MATERIALIZED (
  SELECT user_id, q, row_number() OVER (PARTITION BY user_id ORDER BY seq) AS rn
  FROM search_log WHERE q <> ''
), fold(user_id, rn, hist) AS (
  SELECT DISTINCT user_id, CAST(0 AS BIGINT), CAST([] AS VARCHAR[]) FROM search_log WHERE user_id IS NOT NULL
  UNION ALL
  SELECT f.user_id, f.rn + 1,
         CASE WHEN list_contains(f.hist, o.q) THEN f.hist
              WHEN len(f.hist) >= 10 THEN list_append(list_slice(f.hist, 2, len(f.hist)), o.q)
              ELSE list_append(f.hist, o.q) END
  FROM fold f JOIN ordered o ON o.user_id = f.user_id AND o.rn = f.rn + 1
), final AS (
  SELECT user_id, arg_max(hist, rn) AS history FROM fold GROUP BY user_id
)
SELECT user_id, history, list_reverse(list_slice(history, greatest(len(history) - 4, 1), len(history))) AS recent
FROM final
