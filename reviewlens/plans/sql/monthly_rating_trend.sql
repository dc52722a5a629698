-- Reviews and mean rating per product and UTC calendar month.
SELECT asin, CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(unixReviewTime / 86400) AS INTEGER)) AS DATE) AS month,
       count(*) AS reviews, avg(overall) AS avg_rating
FROM book_reviews
WHERE asin IS NOT NULL AND unixReviewTime IS NOT NULL
GROUP BY ALL
