-- Mean review length and distinct reviews per (asin, price) over the joined tables.
WITH joined AS (
    SELECT r.asin, m.price, r.row_id,
           strlen(r.reviewText) - strlen(replace(r.reviewText, ' ', '')) + 1 AS len
    FROM book_reviews r JOIN book_meta m ON r.asin = m.asin
    WHERE r.reviewText IS NOT NULL AND m.price IS NOT NULL AND NOT isnan(m.price)
)
SELECT asin, price, avg(len) AS avg_length, count(DISTINCT row_id) AS reviews
FROM joined
GROUP BY asin, price
