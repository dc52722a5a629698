-- Each review text cut at every run of characters other than ASCII letters and digits.
SELECT row_id, regexp_split_to_array(reviewText, '[^A-Za-z0-9]+') AS pieces FROM book_reviews
