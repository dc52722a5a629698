-- Unicode code points of each review text.
SELECT row_id, length(reviewText)::INTEGER AS n_chars FROM book_reviews
