-- uses: _records, _identity
SELECT identity, min(seq) AS seq FROM ident GROUP BY identity
