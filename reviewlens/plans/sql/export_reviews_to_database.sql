-- The typed reviews as copied to the serving database.
SELECT * FROM book_reviews
