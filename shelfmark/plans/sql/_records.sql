-- Shared prefix: lookup lines that are one standard JSON object (no bare NaN or
-- Infinity outside strings), with the fields later queries read.
WITH parsed AS (
  SELECT seq, line FROM lookup_lines
  WHERE CASE WHEN json_valid(line)
              AND NOT regexp_matches(regexp_replace(line, '"(\\.|[^"\\])*"', '', 'g'), '(NaN|Infinity)')
             THEN json_type(line) = 'OBJECT' ELSE false END
), recs AS (
  SELECT seq, line,
         json_extract_string(line, '$.original_id') AS original_id,
         CASE WHEN json_type(line, '$.google_book_data') = 'OBJECT'
              THEN len(json_keys(line, '$.google_book_data')) END AS payload_keys
  FROM parsed
), matched AS (
  SELECT seq, line, original_id,
         json_extract(line, '$.google_book_data') AS g,
         json_keys(line, '$.google_book_data') AS gkeys
  FROM recs WHERE payload_keys > 0
), flat AS (
  SELECT seq, original_id,
         json_extract_string(g, '$.title') AS title,
         json_extract_string(g, '$.subtitle') AS subtitle,
         CASE WHEN NOT list_contains(gkeys, 'authors') THEN []::VARCHAR[]
              ELSE from_json(json_extract(g, '$.authors'), '["VARCHAR"]') END AS authors,
         json_extract_string(g, '$.description') AS description,
         from_json(json_extract(g, '$.industry_identifiers'), '[{"type":"VARCHAR","identifier":"VARCHAR"}]') AS ids,
         CASE WHEN NOT list_contains(gkeys, 'categories') THEN []::VARCHAR[]
              ELSE from_json(json_extract(g, '$.categories'), '["VARCHAR"]') END AS categories,
         TRY_CAST(json_extract(g, '$.page_count') AS INTEGER) AS page_count,
         json_extract_string(g, '$.published_date') AS published_date,
         json_extract_string(g, '$.thumbnail') AS thumbnail,
         json_extract_string(g, '$.preview_link') AS preview_link,
         json_extract_string(g, '$.google_id') AS google_id,
         TRY_CAST(json_extract(g, '$.average_rating') AS DOUBLE) AS average_rating
  FROM matched
), reglast AS (
  SELECT k AS acc_no,
         arg_max(coalesce(regexp_replace(edition_volume, '^{WS}+|{WS}+$', '', 'g'), ''), seq) AS edition_volume,
         arg_max(coalesce(regexp_replace(publisher_info, '^{WS}+|{WS}+$', '', 'g'), ''), seq) AS publisher_info,
         arg_max(coalesce(regexp_replace(book_no, '^{WS}+|{WS}+$', '', 'g'), ''), seq) AS book_no
  FROM (SELECT *, regexp_replace(acc_no, '^{WS}+|{WS}+$', '', 'g') AS k FROM accession_register)
  WHERE k IS NOT NULL AND k <> ''
  GROUP BY k
), cleaned AS (
  SELECT f.seq, f.title, f.subtitle, f.authors, f.description,
         list_filter(f.ids, lambda x: x.type = 'ISBN_13')[-1].identifier AS isbn_13,
         list_filter(f.ids, lambda x: x.type = 'ISBN_10')[-1].identifier AS isbn_10,
         f.categories, f.page_count, f.published_date, f.thumbnail, f.preview_link, f.google_id,
         r.edition_volume, r.publisher_info, r.book_no
  FROM flat f LEFT JOIN reglast r ON r.acc_no = regexp_replace(f.original_id, '^{WS}+|{WS}+$', '', 'g')
)
