-- Reviews reduced to product key and text.
SELECT asin, reviewText FROM book_reviews
