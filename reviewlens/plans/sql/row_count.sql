-- Rows of the review table.
SELECT count(*) AS "rows" FROM book_reviews
