-- uses: _bibtex
SELECT seq, feed_id, reason IS NULL AS accepted, reason FROM bib_guard
