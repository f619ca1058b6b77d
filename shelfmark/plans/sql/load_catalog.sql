-- uses: _records, _dedup, _load
SELECT * FROM loaded
