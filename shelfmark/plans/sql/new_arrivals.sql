-- uses: _bibtex
SELECT f.seq, f.entry_pos, f.acc_no, f.title, f.author
FROM bib_first_rows f JOIN bib_guard g ON g.seq = f.seq AND g.reason IS NULL
WHERE NOT EXISTS (SELECT 1 FROM accession_register a WHERE a.acc_no = f.acc_no)
