SELECT seq, acc_no, title, author, edition_volume, publisher_info, book_no, acc_date, price
FROM accession_register
