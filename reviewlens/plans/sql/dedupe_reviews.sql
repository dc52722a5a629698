-- Reviews without later copies (equal in every column but row_id, NULL equal to NULL).
SELECT min(row_id) AS row_id, asin, helpful, overall, reviewText, reviewTime, reviewerID, reviewerName, summary, unixReviewTime
FROM book_reviews
GROUP BY asin, helpful, overall, reviewText, reviewTime, reviewerID, reviewerName, summary, unixReviewTime
