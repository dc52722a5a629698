-- Pearson r of price and mean review length, one observation per positively priced metadata row.
WITH lengths AS (
    SELECT asin,
           avg(strlen(coalesce(reviewText, '')) - strlen(replace(coalesce(reviewText, ''), ' ', '')) + 1) AS y
    FROM book_reviews
    WHERE asin IS NOT NULL
    GROUP BY asin
), obs AS (
    SELECT m.price AS x, l.y
    FROM book_meta m JOIN lengths l ON m.asin = l.asin
    WHERE m.price IS NOT NULL AND NOT isnan(m.price) AND m.price > 0
)
SELECT count(*) AS n,
       CASE WHEN count(*) >= 2 AND min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r
FROM obs
