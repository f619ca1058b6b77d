-- uses: _bibtex
SELECT seq, entry_pos, bib_id, fields, is_valid FROM bib_entries
