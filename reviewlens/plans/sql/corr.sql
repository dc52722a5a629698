-- Pearson r of price and review length over every joined (metadata row, review) pair.
WITH joined AS (
    SELECT m.price AS x,
           strlen(r.reviewText) - strlen(replace(r.reviewText, ' ', '')) + 1 AS y
    FROM book_reviews r JOIN book_meta m ON r.asin = m.asin
    WHERE r.reviewText IS NOT NULL AND m.price IS NOT NULL AND NOT isnan(m.price)
)
SELECT count(*) AS n,
       CASE WHEN count(*) >= 2 AND min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r
FROM joined
