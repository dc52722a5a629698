-- Products, reviews and mean rating per price band of the metadata rows.
WITH products AS (
    SELECT DISTINCT asin,
           CASE WHEN price < 1 THEN 'under 1' WHEN price < 3 THEN '1 to 3' WHEN price < 10 THEN '3 to 10'
                ELSE '10 or more' END AS band
    FROM book_meta
    WHERE asin IS NOT NULL AND price IS NOT NULL AND NOT isnan(price) AND price >= 0
), per_product AS (
    SELECT asin, count(*) AS reviews, sum(overall) AS rating_sum, count(overall) AS rated
    FROM book_reviews WHERE asin IS NOT NULL GROUP BY asin
)
SELECT band, count(*) AS products, coalesce(sum(reviews), 0) AS reviews,
       CASE WHEN sum(rated) > 0 THEN sum(rating_sum) / sum(rated) END AS avg_rating
FROM products p LEFT JOIN per_product r ON p.asin = r.asin
GROUP BY band
