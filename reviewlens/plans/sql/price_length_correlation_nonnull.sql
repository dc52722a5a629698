-- Pearson r after joining reviews with text to metadata with a real price; one observation per (asin, price).
WITH joined AS (
    SELECT r.asin, m.price,
           strlen(r.reviewText) - strlen(replace(r.reviewText, ' ', '')) + 1 AS len
    FROM book_reviews r JOIN book_meta m ON r.asin = m.asin
    WHERE r.reviewText IS NOT NULL AND m.price IS NOT NULL AND NOT isnan(m.price)
), obs AS (
    SELECT asin, price AS x, avg(len) AS y FROM joined GROUP BY asin, price
)
SELECT count(*) AS n,
       CASE WHEN count(*) >= 2 AND min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r
FROM obs
