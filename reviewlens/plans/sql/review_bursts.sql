-- Runs of reviews of a product with gaps of at most two days.
WITH timed AS (
  SELECT asin, unixReviewTime AS t, overall,
    coalesce(unixReviewTime - lag(unixReviewTime) OVER (PARTITION BY asin ORDER BY unixReviewTime) > 172800, true) AS starts
  FROM book_reviews
  WHERE asin IS NOT NULL AND unixReviewTime IS NOT NULL
), runs AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY asin ORDER BY t) AS run FROM timed
)
SELECT asin, min(t) AS first_time, max(t) AS last_time, count(*) AS reviews, avg(overall) AS avg_rating
FROM runs
GROUP BY asin, run
