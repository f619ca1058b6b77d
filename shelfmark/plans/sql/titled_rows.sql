-- uses: _records, _enrich
SELECT seq, acc_no, clean_title, clean_author FROM cleaned_reg WHERE clean_title <> ''
