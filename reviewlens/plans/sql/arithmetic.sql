-- Numerator and denominator factors of the Pearson formula over the price / mean-length observations.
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
), s AS (
    SELECT count(*)::DOUBLE AS n, sum(x) AS sx, sum(y) AS sy, sum(x * y) AS sxy,
           sum(x * x) AS sxx, sum(y * y) AS syy
    FROM obs
)
SELECT n::BIGINT AS n,
       n * sxy - sx * sy AS numerator,
       n * sxx - sx * sx AS "left",
       n * syy - sy * sy AS "right",
       sqrt((n * sxx - sx * sx) * (n * syy - sy * sy)) AS denominator
FROM s
