-- Reviews and mean review length per product after every review has arrived.
SELECT asin, count(*) AS reviews,
       avg(strlen(coalesce(reviewText, '')) - strlen(replace(coalesce(reviewText, ''), ' ', '')) + 1) AS avg_length
FROM book_reviews
WHERE asin IS NOT NULL
GROUP BY asin
