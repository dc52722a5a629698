-- The five reviews with the smallest row index.
SELECT * FROM book_reviews ORDER BY row_id LIMIT 5
