-- Products with more than one metadata row: rows, distinct whole rows, distinct prices (NULL and NaN count).
WITH canon AS (
    SELECT asin, title, price, brand, description, imUrl, categories, related,
           list_sort(map_entries(salesRank)) AS sales_rank
    FROM book_meta
), versions AS (
    SELECT asin, count(*) AS versions FROM (SELECT DISTINCT * FROM canon) GROUP BY asin
), prices AS (
    SELECT asin, count(*) AS prices FROM (SELECT DISTINCT asin, price FROM book_meta) GROUP BY asin
)
SELECT m.asin, count(*) AS "rows", any_value(v.versions) AS versions, any_value(p.prices) AS prices
FROM book_meta m JOIN versions v ON m.asin = v.asin JOIN prices p ON m.asin = p.asin
GROUP BY m.asin
HAVING count(*) > 1
