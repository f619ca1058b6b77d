-- uses: _records, _enrich
SELECT seq, acc_no, title, author FROM pending
