-- Distinct 'also bought' keys per product and how many of them have metadata.
WITH pairs AS (
    SELECT DISTINCT asin, bought
    FROM (SELECT asin, unnest(related.also_bought) AS bought FROM book_meta)
    WHERE bought IS NOT NULL
), per_product AS (
    SELECT p.asin, count(*) AS also_bought,
           count(*) FILTER (WHERE p.bought IN (SELECT asin FROM book_meta)) AS with_metadata
    FROM pairs p
    GROUP BY p.asin
)
SELECT asin, also_bought, with_metadata, with_metadata / also_bought AS share FROM per_product
