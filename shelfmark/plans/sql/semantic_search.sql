-- uses: _semantic
SELECT query_id, id, rank, distance FROM sem
