-- uses: _records, _dedup, _load
SELECT seq, id FROM loaded
