-- Reviews with NULL string values replaced by ''.
SELECT row_id, coalesce(asin, '') AS asin, coalesce(helpful, '') AS helpful, overall,
       coalesce(reviewText, '') AS reviewText, coalesce(reviewTime, '') AS reviewTime,
       coalesce(reviewerID, '') AS reviewerID, coalesce(reviewerName, '') AS reviewerName,
       coalesce(summary, '') AS summary, unixReviewTime
FROM book_reviews
