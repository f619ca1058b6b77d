-- uses: _records, _enrich, _build, _dedup_all, _load
SELECT * FROM loaded
