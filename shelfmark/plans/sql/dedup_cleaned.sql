-- uses: _records, _dedup
SELECT * FROM deduped
