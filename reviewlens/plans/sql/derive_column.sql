-- Every review with its length in U+0020-separated pieces.
SELECT *, (strlen(reviewText) - strlen(replace(reviewText, ' ', '')) + 1)::INTEGER AS review_length FROM book_reviews
