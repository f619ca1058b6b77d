-- uses: _records, _bibtex
, rejected AS (
  SELECT 'line' AS source, seq, 0 AS entry_pos,
         CASE WHEN regexp_matches(coalesce(line, ''), '^{WS}*$') THEN 'blank' ELSE 'invalid' END AS reason, line AS content
  FROM lookup_lines WHERE seq NOT IN (SELECT seq FROM recs)
  UNION ALL
  SELECT 'export', seq, 0, reason, content FROM bib_guard JOIN bib_exports USING (seq) WHERE reason IS NOT NULL
  UNION ALL
  SELECT 'entry', seq, entry_pos, CASE WHEN balanced THEN 'no_key' ELSE 'unbalanced' END, entry
  FROM bib_keyed JOIN bib_guard USING (seq) WHERE reason IS NULL AND NOT (balanced AND bib_id <> '')
)
SELECT source, seq, entry_pos, reason, regexp_replace(content, '^{WS}+|{WS}+$', '', 'g') AS content FROM rejected
