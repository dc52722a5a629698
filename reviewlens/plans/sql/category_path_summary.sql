-- Each product once per node of the category tree, then all of its reviews.
WITH paths AS (
  SELECT asin, list_filter(names, lambda name: name IS NOT NULL) AS names
  FROM (SELECT asin, unnest(categories) AS names FROM book_meta)
), nodes AS (
  SELECT DISTINCT asin, array_to_string(names[1:level], ' > ') AS path, level::INT AS level
  FROM (SELECT asin, names, unnest(range(1, len(names) + 1)) AS level FROM paths)
)
SELECT path, level, count(DISTINCT n.asin) AS products, count(r.row_id) AS reviews, avg(r.overall) AS avg_rating
FROM nodes n LEFT JOIN book_reviews r ON r.asin = n.asin
GROUP BY path, level
