-- Reviews, distinct products, mean rating and first/last UTC day per reviewer.
SELECT reviewerID, count(*) AS reviews, count(DISTINCT asin) AS products, avg(overall) AS avg_rating,
       min(DATE '1970-01-01' + CAST(floor(unixReviewTime / 86400) AS INTEGER)) AS first_day,
       max(DATE '1970-01-01' + CAST(floor(unixReviewTime / 86400) AS INTEGER)) AS last_day
FROM book_reviews
WHERE reviewerID IS NOT NULL
GROUP BY reviewerID
