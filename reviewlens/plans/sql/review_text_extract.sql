-- Reviews with text, as written to and read back from the CSV extract.
SELECT row_id, asin, reviewText FROM book_reviews WHERE reviewText IS NOT NULL
