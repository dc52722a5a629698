-- Review key, product as asin_id and length as review_split (NULL text as '').
SELECT row_id, asin AS asin_id,
       (strlen(coalesce(reviewText, '')) - strlen(replace(coalesce(reviewText, ''), ' ', '')) + 1)::INTEGER AS review_split
FROM book_reviews
