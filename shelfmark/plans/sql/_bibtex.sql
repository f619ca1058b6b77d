-- BibTeX entries of every export: an entry starts at a line beginning with '@';
-- its key is the text between the first '{' and the next ','; it is valid when
-- its braces balance and the key is not ''.  Fields are name = {value},
-- name = "value" or name = bare, the value losing its outer delimiters.
WITH bib_lines AS (
  SELECT seq, unnest(string_split(content, chr(10))) AS line,
         generate_subscripts(string_split(content, chr(10)), 1) AS ln
  FROM bib_exports
), bib_tagged AS (
  SELECT seq, ln, line,
         sum(CASE WHEN starts_with(line, '@') THEN 1 ELSE 0 END) OVER (PARTITION BY seq ORDER BY ln) AS entry_pos
  FROM bib_lines
), bib_text AS (
  SELECT seq, CAST(entry_pos AS INTEGER) AS entry_pos, string_agg(line, chr(10) ORDER BY ln) AS entry
  FROM bib_tagged WHERE entry_pos > 0 GROUP BY seq, entry_pos
), bib_keyed AS (
  SELECT seq, entry_pos, entry,
         CASE WHEN contains(entry, '{')
              THEN regexp_replace(regexp_extract(entry, '^[^{]*\{([^,]*)', 1), '^{WS}+|{WS}+$', '', 'g')
              ELSE '' END AS bib_id,
         NOT regexp_matches(
           regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(entry,
             '\{[^{}]*\}', '', 'g'), '\{[^{}]*\}', '', 'g'), '\{[^{}]*\}', '', 'g'), '\{[^{}]*\}', '', 'g'),
             '\{[^{}]*\}', '', 'g'), '[{}]') AS balanced,
         substring(entry, strpos(entry, ',') + 1) AS body
  FROM bib_text
), bib_pairs AS (
  SELECT seq, entry_pos, bib_id, balanced AND bib_id <> '' AS is_valid,
         regexp_extract_all(body, '([^\s=,{}"]+)\s*=\s*(\{(?:[^{}]|\{(?:[^{}]|\{[^{}]*\})*\})*\}|"[^"]*"|[^\s,}][^,}]*)', 1) AS names,
         regexp_extract_all(body, '([^\s=,{}"]+)\s*=\s*(\{(?:[^{}]|\{(?:[^{}]|\{[^{}]*\})*\})*\}|"[^"]*"|[^\s,}][^,}]*)', 2) AS raw_values
  FROM bib_keyed
), bib_entries AS (
  SELECT seq, entry_pos, bib_id, is_valid,
         CASE WHEN is_valid THEN map_from_entries(list_filter(
           list_transform(list_zip(names, raw_values), lambda p: {'k': lower(p[1]),
             'v': regexp_replace(CASE WHEN starts_with(p[2], '{') OR starts_with(p[2], '"')
                                      THEN substring(p[2], 2, length(p[2]) - 2) ELSE p[2] END,
                                 '^{WS}+|{WS}+$', '', 'g')}),
           lambda e, i: NOT list_contains(list_transform(list_slice(names, i + 1, len(names)), lambda n: lower(n)), e.k)))
         END AS fields
  FROM bib_pairs
), bib_guard AS (
  SELECT seq, feed_id, fetched_at,
         CASE WHEN regexp_matches(content, '^{WS}*<') THEN 'html'
              WHEN contains(content, 'Security Check') THEN 'security_check' END AS reason
  FROM bib_exports
), bib_rows AS (
  SELECT seq, entry_pos, bib_id AS acc_no,
         coalesce(regexp_replace(fields['title'], '^{WS}+|{WS}+$', '', 'g'), '') AS title,
         coalesce(regexp_replace(fields['author'], '^{WS}+|{WS}+$', '', 'g'), '') AS author
  FROM bib_entries WHERE is_valid
), bib_first AS (
  SELECT seq, min(entry_pos) AS entry_pos, acc_no FROM bib_rows GROUP BY seq, acc_no
), bib_first_rows AS (
  SELECT r.* FROM bib_rows r JOIN bib_first f USING (seq, entry_pos)
)
