WITH rated AS (
  SELECT reviewerID, overall - avg(overall) OVER (PARTITION BY asin) AS above
  FROM book_reviews
  WHERE asin IS NOT NULL AND overall IS NOT NULL
)
SELECT reviewerID, count(*) AS reviews, avg(above) AS bias
FROM rated
WHERE reviewerID IS NOT NULL
GROUP BY reviewerID
HAVING count(*) >= 5
