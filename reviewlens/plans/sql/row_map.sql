-- Review key, product and piece count, as the per-row function computes them.
SELECT row_id, asin,
       (strlen(coalesce(reviewText, '')) - strlen(replace(coalesce(reviewText, ''), ' ', '')) + 1)::INTEGER AS review_split
FROM book_reviews
