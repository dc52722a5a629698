-- Review key, product and length in U+0020-separated pieces (NULL text gives NULL).
SELECT row_id, asin, (strlen(reviewText) - strlen(replace(reviewText, ' ', '')) + 1)::INTEGER AS reviewLength FROM book_reviews
