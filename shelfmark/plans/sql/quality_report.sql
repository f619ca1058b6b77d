-- uses: _records, _dedup, _load, _funnel
SELECT CAST(stage_order AS INTEGER) AS stage_order, stage, rows_in, rows_out,
       CASE WHEN rows_in = 0 THEN NULL ELSE rows_out / rows_in END AS rate
FROM (
  SELECT 1 AS stage_order, 'source' AS stage, register AS rows_in, register AS rows_out FROM funnel
  UNION ALL SELECT 2, 'enrichment', parsed, matched FROM funnel
  UNION ALL SELECT 3, 'dedup', matched, deduped FROM funnel
  UNION ALL SELECT 4, 'load', deduped, loaded FROM funnel
)
