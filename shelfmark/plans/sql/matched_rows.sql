-- uses: _records
SELECT seq, original_id, json_extract_string(g, '$.google_id') AS google_id FROM matched
