-- Anchors with an href of every listing page, in document order, with their
-- href and text (tags removed) after decoding the usual character references.
WITH raw_anchors AS (
  SELECT page_id, unnest(regexp_extract_all(html, '(?is)<a\b[^>]*>.*?</a>')) AS a,
         generate_subscripts(regexp_extract_all(html, '(?is)<a\b[^>]*>.*?</a>'), 1) AS anchor_pos
  FROM shelf_pages
), href_anchors AS (
  SELECT page_id, anchor_pos,
         CASE WHEN regexp_matches(a, '(?is)^<a\b[^>]*?\shref\s*=\s*"') THEN regexp_extract(a, '(?is)^<a\b[^>]*?\shref\s*=\s*"([^"]*)"', 1)
              WHEN regexp_matches(a, '(?is)^<a\b[^>]*?\shref\s*=\s*''') THEN regexp_extract(a, '(?is)^<a\b[^>]*?\shref\s*=\s*''([^'']*)''', 1)
              ELSE regexp_extract(a, '(?is)^<a\b[^>]*?\shref\s*=\s*([^\s"''>]+)', 1) END AS raw_href,
         regexp_replace(regexp_replace(a, '(?is)^<a\b[^>]*>|</a>$', '', 'g'), '(?s)<[^>]*>', '', 'g') AS raw_text
  FROM raw_anchors WHERE regexp_matches(a, '(?is)^<a\b[^>]*?\shref\s*=')
), page_anchors AS (
  SELECT page_id, anchor_pos,
         replace(replace(replace(replace(replace(replace(raw_href, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&#x27;', ''''), '&amp;', '&') AS href,
         replace(replace(replace(replace(replace(replace(raw_text, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&#x27;', ''''), '&amp;', '&') AS text
  FROM href_anchors
), page_shelf AS (
  SELECT p.page_id,
         (SELECT split_part(substring(a.href, strpos(a.href, 'shelfnumber=') + 12), '&', 1)
          FROM page_anchors a
          WHERE a.page_id = p.page_id AND contains(lower(a.text), 'new arrivals') AND contains(a.href, 'shelfnumber=')
          ORDER BY a.anchor_pos LIMIT 1) AS found_shelf
  FROM shelf_pages p
)
