-- Row counts of the catalogue stages.
WITH funnel AS (
  SELECT (SELECT count(*) FROM lookup_lines) AS lines,
         (SELECT count(*) FROM recs) AS parsed,
         (SELECT count(*) FROM matched) AS matched,
         (SELECT count(*) FROM deduped) AS deduped,
         (SELECT count(*) FROM loaded) AS loaded,
         (SELECT count(*) FROM accession_register) AS register,
         (SELECT count(*) FROM accession_register a
          WHERE NOT EXISTS (SELECT 1 FROM recs r WHERE r.original_id = a.acc_no)) AS pending
)
