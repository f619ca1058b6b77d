-- The accessions the newest accepted export of the new-arrivals shelf adds:
-- the shelf comes from the page with the lowest page_id, else 393.
WITH sync_shelf AS (
  SELECT coalesce((SELECT found_shelf FROM page_shelf ORDER BY page_id LIMIT 1), '393') AS shelf
), sync_export AS (
  SELECT arg_max(g.seq, (g.fetched_at, g.seq)) AS seq
  FROM bib_guard g WHERE g.reason IS NULL AND g.feed_id = (SELECT shelf FROM sync_shelf)
), synced AS (
  SELECT f.acc_no, f.title, f.author, f.seq AS feed_seq, f.entry_pos
  FROM bib_first_rows f
  WHERE f.seq = (SELECT seq FROM sync_export)
    AND NOT EXISTS (SELECT 1 FROM accession_register a WHERE a.acc_no = f.acc_no)
)
