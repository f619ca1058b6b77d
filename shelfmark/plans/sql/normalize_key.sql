-- uses: _records
SELECT 'register' AS source, seq AS pos, acc_no AS raw, regexp_replace(acc_no, '^{WS}+|{WS}+$', '', 'g') AS key
FROM accession_register
UNION ALL
SELECT 'lookup', seq, original_id, regexp_replace(original_id, '^{WS}+|{WS}+$', '', 'g') FROM recs
