-- uses: _cards
SELECT * FROM details
