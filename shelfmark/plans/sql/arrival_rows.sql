-- uses: _bibtex
SELECT seq, entry_pos, acc_no, title, author FROM bib_rows
