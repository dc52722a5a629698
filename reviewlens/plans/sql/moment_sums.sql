-- Count, power sums and ranges of the price / mean-length observations.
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
SELECT count(*) AS n, sum(x) AS sum_x, sum(y) AS sum_y, sum(x * y) AS sum_xy,
       sum(x * x) AS sum_xx, sum(y * y) AS sum_yy,
       min(x) AS min_x, max(x) AS max_x, min(y) AS min_y, max(y) AS max_y
FROM obs
