-- uses: _bibtex, _anchors, _sync
SELECT acc_no, title, author, feed_seq, entry_pos FROM synced
