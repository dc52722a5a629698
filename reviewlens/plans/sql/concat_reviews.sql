-- A product's review texts joined by one space in file order.
SELECT asin, count(reviewText) AS reviews, string_agg(reviewText, ' ' ORDER BY row_id) AS document
FROM book_reviews
WHERE asin IS NOT NULL
GROUP BY asin
