-- Positively priced metadata rows with their product's mean review length.
WITH lengths AS (
    SELECT asin AS asin_id,
           avg(strlen(coalesce(reviewText, '')) - strlen(replace(coalesce(reviewText, ''), ' ', '')) + 1) AS avg_length
    FROM book_reviews
    WHERE asin IS NOT NULL
    GROUP BY asin
)
SELECT m.asin, m.price, l.avg_length
FROM book_meta m JOIN lengths l ON m.asin = l.asin_id
WHERE m.price IS NOT NULL AND NOT isnan(m.price) AND m.price > 0
