-- uses: _records
SELECT * FROM cleaned
