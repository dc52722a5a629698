-- Mean review length (U+0020-separated pieces, NULL text as '') per product.
SELECT asin,
       avg(strlen(coalesce(reviewText, '')) - strlen(replace(coalesce(reviewText, ''), ' ', '')) + 1) AS avg_length
FROM book_reviews
WHERE asin IS NOT NULL
GROUP BY asin
