-- uses: _records, _dedup, _load, _funnel
SELECT stage, rows_in, rows_out, rows_in - rows_out AS dropped FROM (
  SELECT 'parse' AS stage, lines AS rows_in, parsed AS rows_out FROM funnel
  UNION ALL SELECT 'transform', parsed, matched FROM funnel
  UNION ALL SELECT 'dedup', matched, deduped FROM funnel
  UNION ALL SELECT 'load', deduped, loaded FROM funnel
  UNION ALL SELECT 'pending', register, pending FROM funnel
)
