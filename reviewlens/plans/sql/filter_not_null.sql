-- Reviews that have a text.
SELECT row_id, asin, reviewText FROM book_reviews WHERE reviewText IS NOT NULL
